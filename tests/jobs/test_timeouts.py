import random
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from martkit.errors import LoadError
from martkit.jobs.streams import (
    stream_application_timeouts,
    stream_waiting_applications,
)
from martkit.jobs.streams.timeouts import InterviewTimeoutMonitor, wait_for_interviews
from martkit.sources.tables import TableStore
from martkit.streaming.keyed_state import (
    MIN_SHARDS,
    ROWS_PER_SHARD,
    get_or_init_shard_count,
    shard_by_id_pair,
)
from tests.support import add_file, assert_same_rows, get_physical_plan, state_rows

START = datetime(2024, 1, 1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
COLUMNS = ["event_id", "candidate_id", "job_id", "time", "is_interview"]


def event(event_id, event_type, candidate_id, offset, delay=timedelta(0)):
    return {
        "event_id": event_id,
        "candidate_id": candidate_id,
        "job_id": 7,
        "event_type": event_type,
        "event_timestamp": START + offset,
        "received_at": START + offset + delay,
    }


def test_timer_survives_restarts_and_fires_with_microsecond_precision(
    spark, tmp_path, store, few_partitions
):
    def run_batch(*events):
        data_dir = add_file(tmp_path, "candidate_events", events)
        return stream_application_timeouts(spark, data_dir, store.root)

    applications = [event(n, "apply", 5000 * n, 0 * DAY) for n in (1, 2, 3)]
    assert (
        run_batch(
            *applications, applications[0], event(4, "view", None, 8 * DAY)
        ).count()
        == 0
    )
    assert state_rows(spark, store.path("application_alerts")) == 3

    on_time_event = event(5, "interview", 10_000, 7 * DAY, delay=DAY)
    late_event = event(6, "interview", 15_000, 7 * DAY, delay=DAY + TICK)
    alerts_df = run_batch(on_time_event, late_event, late_event)
    assert_same_rows(
        alerts_df, [(n, 5000 * n, 7, START, START + 7 * DAY) for n in (1, 3)]
    )
    assert state_rows(spark, store.path("application_alerts")) == 0
    assert_same_rows(
        store.table("late_candidate_events").read().select("event_id"), [(6,)]
    )
    assert not store.table("withdrawn_alerts").exists()


def test_waiting_applications_reflect_state_with_out_of_order_files(
    spark, tmp_path, store, few_partitions
):
    def run_batch(*events):
        data_dir = add_file(tmp_path, "candidate_events", events)
        return stream_waiting_applications(spark, data_dir, store.root)

    def expected_rows(*days):
        return [
            (day, day, 7, START + day * DAY, START + (day + 7) * DAY) for day in days
        ]

    applications = [event(day, "apply", day, day * DAY) for day in (0, 1, 1, 2)]
    evicted_interview = event(10, "interview", 3, 4 * DAY)
    assert_same_rows(
        run_batch(*applications, evicted_interview, event(11, "view", 9, 8 * DAY)),
        expected_rows(0, 1, 2),
    )

    out_of_order = [event(day, "apply", day, day * DAY) for day in (3, 4)]
    assert_same_rows(
        run_batch(*out_of_order, event(12, "interview", 2, 9 * DAY)),
        expected_rows(1, 4),
    )
    monitor = InterviewTimeoutMonitor(
        TableStore(spark, store.path("interview_backlog")), 7 * DAY
    )
    assert_same_rows(monitor.alerts(), expected_rows(0))
    assert "candidate_events.parquet" not in get_physical_plan(monitor.waiting())


@pytest.mark.parametrize(
    "ids", [("id", "id"), ("id", "7L"), ("7L", "id"), ("-id", "id + 1")]
)
def test_id_patterns_do_not_cause_shard_skew(spark, ids):
    pairs_df = spark.range(1_000_000).selectExpr(*ids).toDF("candidate_id", "job_id")
    shard_sizes_df = pairs_df.groupBy(shard_by_id_pair(*pairs_df.columns)).count()
    assert shard_sizes_df.agg(F.max("count")).first()[0] < 10_000


def test_timeout_shard_count_is_bounded_for_large_sparse_ids(
    spark, tmp_path, store, few_partitions
):
    applications = [event(n, "apply", n * 10**12, DAY) for n in range(400)]
    data_dir = add_file(tmp_path, "candidate_events", applications)
    assert stream_application_timeouts(spark, data_dir, store.root).count() == 0
    assert 0 < state_rows(spark, store.path("application_alerts")) <= MIN_SHARDS


def test_backlog_shard_count_is_bounded_for_large_sparse_ids(
    spark, tmp_path, store, few_partitions
):
    applications = [event(n, "apply", -n * 10**12, DAY) for n in range(400)]
    data_dir = add_file(tmp_path, "candidate_events", applications)
    waiting_df = stream_waiting_applications(spark, data_dir, store.root)
    assert_same_rows(waiting_df.select("event_id"), zip(range(400)))
    assert (
        state_rows(spark, store.path("interview_backlog/application_alerts"))
        <= MIN_SHARDS
    )


def test_batch_writes_one_file_per_id_range_not_per_task(spark, tmp_path, store):
    num_id_ranges = 5
    expired = [
        event(n % num_id_ranges * 10**9 + n, "apply", n, 0 * DAY) for n in range(400)
    ]
    data_dir = add_file(
        tmp_path, "candidate_events", [*expired, event(400, "apply", 1, 9 * DAY)]
    )
    waiting_df = stream_waiting_applications(spark, data_dir, store.root)
    assert_same_rows(waiting_df.select("event_id"), [(400,)])
    alerts_table = TableStore(spark, store.path("interview_backlog")).table(
        "application_alerts"
    )
    assert alerts_table.read().count() == len(expired)
    partition_dirs = alerts_table.paths(alerts_table.manifest())
    assert len(partition_dirs) >= num_id_ranges
    assert [len(list(Path(path).glob("*.parquet"))) for path in partition_dirs] == [
        1
    ] * len(partition_dirs)


def test_shard_count_is_fixed_by_first_run_row_count(spark, tmp_path):
    assert get_or_init_shard_count(spark, f"{tmp_path}/small", lambda: 0) == MIN_SHARDS
    assert (
        get_or_init_shard_count(
            spark, f"{tmp_path}/large", lambda: 900 * ROWS_PER_SHARD
        )
        == 900
    )
    assert (
        get_or_init_shard_count(
            spark, f"{tmp_path}/large", lambda: 5000 * ROWS_PER_SHARD
        )
        == 900
    )
    (tmp_path / "unknown/_checkpoint/state").mkdir(parents=True)
    with pytest.raises(LoadError, match="rebuild"):
        get_or_init_shard_count(spark, f"{tmp_path}/unknown", lambda: 0)


@pytest.mark.parametrize("seed", range(20))
def test_timeout_logic_matches_brute_force_for_random_batches(seed):
    rng = random.Random(seed)
    timeout = 7
    grace_period = 2
    events = [
        (event_id, rng.randrange(3), rng.randrange(2), rng.randrange(40), event_id % 2)
        for event_id in range(50)
    ]
    arrivals = [(row[3] + rng.randint(-3, grace_period), row) for row in events]
    arrivals = sorted(arrivals + arrivals[:10])
    bounds = [0, *sorted(rng.sample(range(60), 8)), 60, 60]
    state, watermark, alerts = pd.DataFrame([], columns=COLUMNS, dtype="int64"), -10, []
    for start, stop in zip(bounds, bounds[1:], strict=False):
        batch = pd.DataFrame(
            [row for _, row in arrivals[start:stop]], columns=COLUMNS, dtype="int64"
        )
        update = wait_for_interviews(
            state, batch, watermark, patience=timeout, grace=grace_period
        )
        assert not update.emit.is_straggler.any()
        alerts += update.emit.event_id.tolist()
        state, watermark = update.keep, max(
            [watermark, *(arrival for arrival, _ in arrivals[:stop])]
        )

    interviews = [row for row in events if row[4]]
    assert sorted(alerts) == [
        event_id
        for event_id, *key, time, is_interview in events
        if not is_interview
        and time + timeout + grace_period < watermark
        and not any(
            list(row[1:3]) == key and 0 < row[3] - time <= timeout for row in interviews
        )
    ]
