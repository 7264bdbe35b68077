from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, size

from martkit.errors import LoadError
from martkit.operators.merge import KeyedTable, partition_by_hash
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from martkit.sources.schemas import create_literal_df
from martkit.streaming import event_time, offsets, running, sinks, sources
from martkit.streaming.salting import SaltingConfig
from tests.support import add_file, assert_same_rows, state_rows

pytestmark = pytest.mark.usefixtures("few_partitions")

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)
LATENESS = event_time.LatenessPolicy(
    "event_time", "load_timestamp", timedelta(minutes=15)
)
FEED_TABLE = "job_postings_feed"


def make_hourly_rows(hours: range) -> list[dict]:
    times = {hour: START + hour * HOUR for hour in hours}
    return [
        {"feed_id": hour, "job_id": 1, "event_time": time, "load_timestamp": time}
        for hour, time in times.items()
    ]


def add_up(stored, new):
    aggregations = F.sum("value").alias("value"), F.max(sinks.LAST_BATCH_COLUMN).alias(
        sinks.LAST_BATCH_COLUMN
    )
    return stored.unionByName(new).groupBy("key").agg(*aggregations)


def upsert_hourly_counts(spark, data_dir: str, table: KeyedTable) -> None:
    on_time_df = LATENESS.punctual(
        sources.table_stream(spark, data_dir, FEED_TABLE, max_files=1)
    )
    counts_df = on_time_df.groupBy(event_time.time_window("clock", HOUR)).count()
    counts_df = counts_df.select(
        event_time.from_clock_time("window.start").alias("hour"), "count"
    )
    running.run_available_now(spark, [sinks.upsert_into(counts_df, table, ["hour"])])


def test_batch_retry_is_idempotent(spark, store):
    sum_table, upsert_table = (
        KeyedTable(store, name, partition_by_hash("key"))
        for name in ("summed", "upserted")
    )
    for batch_id in (0, 0, 1, 1):
        batch_df = create_literal_df(
            spark, [(None, 10 + batch_id)], "key int, value bigint"
        )
        sinks.merge_batch(sum_table, batch_df, batch_id, add_up)
        sinks.make_upsert_writer(upsert_table, ["key"])(batch_df, batch_id)
    assert_same_rows(sum_table.read(), [(None, 21, 1)])
    assert_same_rows(upsert_table.read(), [(None, 11)])


def test_stream_resumes_after_failure_between_write_and_checkpoint(
    spark, tmp_path, store
):
    for start_hour in (0, 10, 20):
        data_dir = add_file(
            tmp_path, FEED_TABLE, make_hourly_rows(range(start_hour, start_hour + 10))
        )
    table = KeyedTable(store, "total", partition_by_hash("key"))
    batches = []

    def write_then_fail_once(batch_df, batch_id):
        batches.append((batch_id, batch_df.count()))
        sinks.merge_batch(
            table, batch_df.selectExpr("job_id AS key", "1L AS value"), batch_id, add_up
        )
        if len(batches) == 2:
            raise OSError("stopped before the checkpoint")

    stream_df = sources.table_stream(spark, data_dir, FEED_TABLE, max_files=1)
    with pytest.raises(StreamingQueryException):
        running.run_available_now(
            spark, [sinks.for_each_batch(stream_df, table, write_then_fail_once)]
        )
    running.run_available_now(
        spark, [sinks.for_each_batch(stream_df, table, write_then_fail_once)]
    )
    assert batches == [(0, 10), (1, 10), (1, 10), (2, 10)]
    assert_same_rows(table.read(), [(1, 30, 2)])


def test_state_stays_bounded_with_future_dated_row(spark, tmp_path, store):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    future_row = {"event_time": datetime(2030, 1, 1), "load_timestamp": START}
    for start_hour in (0, 24, 48):
        rows = make_hourly_rows(range(start_hour, start_hour + 24)) + [future_row] * (
            start_hour == 0
        )
        data_dir = add_file(tmp_path, FEED_TABLE, rows)
    table = KeyedTable(store, "windows", lit(0))
    upsert_hourly_counts(spark, data_dir, table)
    hours = [future_row["event_time"], *(START + hour * HOUR for hour in range(72))]
    assert_same_rows(table.read(), [(hour, 1) for hour in hours])
    assert state_rows(spark, table.root) == 4


def test_rows_dropped_by_watermark_fail_current_and_later_runs(spark, tmp_path, store):
    for start_hour in (100, 101, 0):
        data_dir = add_file(
            tmp_path, FEED_TABLE, make_hourly_rows(range(start_hour, start_hour + 1))
        )
    for _ in range(2):
        with pytest.raises(LoadError, match="arrival order"):
            upsert_hourly_counts(spark, data_dir, KeyedTable(store, "windows", lit(0)))


def test_interval_join_evicts_expired_state(spark, tmp_path, store):
    for start_hour in (0, 24):
        data_dir = add_file(
            tmp_path, FEED_TABLE, make_hourly_rows(range(start_hour, start_hour + 24))
        )
    stream_df = sources.table_stream(spark, data_dir, FEED_TABLE, max_files=1)
    joined_df = event_time.interval_join(
        LATENESS.punctual(stream_df, "seen").select("feed_id", "job_id", "seen"),
        LATENESS.punctual(stream_df, "fired").selectExpr(
            "feed_id AS cause", "job_id", "fired"
        ),
        ["job_id"],
        event_clock="seen",
        trigger_clock="fired",
        within=2 * HOUR,
        spread_by="feed_id",
        salting=SaltingConfig(
            ["job_id"], list(spark.sql("SELECT xxhash64(1L)").first()), salts=2
        ),
    ).select("feed_id", "cause")
    path = store.path("matches")
    running.run_available_now(spark, [sinks.to_parquet_sink(joined_df, path)])
    expected = [
        (n, trigger_id) for n in range(48) for trigger_id in range(max(0, n - 2), n + 1)
    ]
    assert_same_rows(sinks.read_parquet_sink(joined_df, path), expected)
    assert state_rows(spark, path, joinSide="left") <= 2
    assert state_rows(spark, path, joinSide="right") <= 6 * 2 * 2


def test_salts_only_hot_keys_detected_on_first_run(spark, store):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "200"}):
        SaltingConfig.declared(store.root, df, ["key"])
    salting = SaltingConfig.declared(store.root, df.limit(0), ["key"])
    salt_counts_df = df.groupBy("key").agg(
        count_distinct(salting.one_salt("id")).alias("used")
    )
    salted_keys_df = salt_counts_df.select(
        "key", "used", size(salting.all_salts()).alias("all")
    ).where("all > 1")
    assert_same_rows(salted_keys_df, [(0, 8, 8)])


def test_json_messages_are_decoded_from_any_source(spark, store, tmp_path_factory):
    topic_dir = tmp_path_factory.mktemp("topic")
    (topic_dir / "0.txt").write_text('{"id": 1}\n{"id": 2, "extra": true}\n')
    stream_df = sources.json_stream(spark, "text", {"path": str(topic_dir)}, "id int")
    running.run_available_now(
        spark, [sinks.to_parquet_sink(stream_df, store.path("out"))]
    )
    assert_same_rows(spark.read.parquet(store.path("out")), [(1,), (2,)])


def test_offsets_include_new_partitions_and_never_decrease(spark):
    log_df = create_literal_df(
        spark, [(0, 5), (0, 9), (1, 0)], "partition_id int, log_offset int"
    )
    committed_df = create_literal_df(
        spark, [(0, 5), (2, 7)], "partition_id int, committed_offset int"
    )
    unread_df = offsets.filter_unread(log_df, committed_df)
    assert_same_rows(unread_df, [(0, 9), (1, 0)])
    assert_same_rows(offsets.advance(committed_df, unread_df), [(0, 9), (1, 0), (2, 7)])


def test_backpressure_pauses_only_above_twice_batch_limit():
    assert offsets.backpressure_signal(1000, 500) == "CONTINUE"
    assert offsets.backpressure_signal(1001, 500) == "PAUSE"
