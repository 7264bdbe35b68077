"""Streaming jobs that ingest messages into tables."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from martkit.functions.columns import first_matching_label, is_true
from martkit.functions.dates import timestamp_ntz_literal
from martkit.functions.documents import (
    integer_or_digits,
    is_present,
    json_integer,
    json_string,
    with_parsed_json,
)
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID, SALARY_COLUMN
from martkit.operators.dedup import keep_first
from martkit.operators.joins import union_all
from martkit.operators.merge import (
    KeyedTable,
    partition_by_id_range,
    partition_by_period,
)
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import POSTING_COLUMNS, read_table
from martkit.streaming import offsets
from martkit.streaming.dedup import append_deduplicated
from martkit.streaming.running import run_available_now
from martkit.streaming.salting import SaltingConfig
from martkit.streaming.sinks import for_each_batch, read_parquet_sink, to_parquet_sink
from martkit.streaming.sources import FILES_PER_BATCH, ReplayableStream, table_stream

logger = logging.getLogger(__name__)

ENVELOPE_SCHEMA = (
    "struct<schema_version: variant, id: variant, title: variant, salary: variant>"
)
# Message schemas by producer version. Messages are upgraded to the latest version.
MESSAGE_SCHEMAS = {
    1: "struct<id: bigint, title: string, salary: string>",
    2: "struct<id: bigint, title: string, salary: bigint>",
}

# Deduplication key: feed rows that match on these columns are duplicates of the same message.
MESSAGE_COLUMNS = (
    "job_id",
    "company_id",
    *POSTING_COLUMNS,
    "job_source",
    "job_skills",
    "event_time",
)

_FEED_TABLE = "job_postings_feed"


def load_first_arrivals(messages: DataFrame, fact_table: KeyedTable) -> None:
    """Insert each job's first message into ``fact_table`` and drop the rest, however late.

    Deduplication runs against the table because streaming state would grow without bound.
    Existing rows are rewritten only if a file read out of order contains an earlier message.
    """

    def keep_first_per_job(*dfs: DataFrame) -> DataFrame:
        return keep_first(union_all(dfs), ["job_id"], ["feed_id"])

    first_messages = keep_first_per_job(
        messages.select(*POSTING_COLUMNS_WITH_ID, "feed_id")
    )
    if fact_table.exists() and _has_earlier_messages(
        messages, fact_table.partitions_of(messages)
    ):
        fact_table.merge(first_messages, keep_first_per_job)
    else:
        fact_table.append_missing(first_messages, ["job_id"])


def _has_earlier_messages(messages: DataFrame, existing: DataFrame) -> bool:
    min_feed_id = messages.agg(F.min("feed_id")).first()[0]
    later_rows = existing.where(col("feed_id") > lit(min_feed_id)).selectExpr(
        "job_id", "feed_id AS kept"
    )
    return not messages.join(later_rows, "job_id").where("feed_id < kept").isEmpty()


def publish_backpressure_signal(
    control_table: Table, arrived: int, read: int, max_files: int
) -> None:
    """Publish the file backlog and a signal telling producers whether to pause."""
    backlog = max(0, arrived - read)
    signal = offsets.backpressure_signal(backlog, max_files)
    logger.info("%d files are waiting: %s", backlog, signal)
    status = create_literal_df(
        control_table.spark, [(backlog, signal)], "backlog bigint, signal string"
    )
    control_table.overwrite(status, files_read=read)


def stream_exactly_once_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the at-least-once feed into a fact table, loading each job exactly once.

    A control table signals producers to pause while the backlog exceeds twice ``max_files``.
    """
    store, feed = TableStore(spark, out_dir), ReplayableStream.of_table(
        spark, data_dir, _FEED_TABLE, max_files
    )
    fact_table = KeyedTable(store, "streamed_postings", partition_by_id_range("job_id"))
    control_table = store.table("ingest_control")
    files_read = control_table.notes().get("files_read", 0)
    # A run processes only the files available when it starts, so listing them once is enough.
    files_arrived = len(feed.stored().inputFiles())

    def write_batch(batch: DataFrame, _: int) -> None:
        nonlocal files_read
        publish_backpressure_signal(control_table, files_arrived, files_read, max_files)
        load_first_arrivals(batch, fact_table)
        files_read += batch.select("file_path").distinct().count()

    messages = feed.stream.select(
        *POSTING_COLUMNS_WITH_ID, "feed_id", "_metadata.file_path"
    )
    run_available_now(spark, [for_each_batch(messages, fact_table, write_batch)])
    publish_backpressure_signal(control_table, files_arrived, files_arrived, max_files)
    store.table("streamed_postings_per_day").overwrite(
        fact_table.read()
        .groupBy("job_posted_date")
        .agg(count("*").alias("unique_jobs"), avg(SALARY_COLUMN).alias("avg_salary"))
    )
    return fact_table.read()


def stream_message_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    memory_hours: float = 24,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append feed messages to a log, dropping redelivered duplicates but keeping all corrections.

    Deduplication state is retained for ``memory_hours`` of arrival time. Later duplicates are
    checked against the log, where a batch reads only the weekly partitions its messages fall in.
    """
    feed = ReplayableStream.of_table(spark, data_dir, _FEED_TABLE, max_files)
    sent_date = coalesce(to_date("event_time"), "job_posted_date")
    message_log = KeyedTable(
        TableStore(spark, out_dir), "message_log", partition_by_period(sent_date)
    )
    flow = append_deduplicated(
        feed.stream,
        message_log,
        MESSAGE_COLUMNS,
        delivery_id="feed_id",
        arrival_time="load_timestamp",
        memory=timedelta(hours=memory_hours),
        salting=SaltingConfig.declared(
            message_log.root, feed.stored(), MESSAGE_COLUMNS
        ),
    )
    run_available_now(spark, [flow])
    return message_log.read()


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add a ``status`` to each message and, if it is 'ok', its fields in the latest schema."""
    message = col("message")
    version = json_integer(message["schema_version"])
    salary = message["salary"]
    error_conditions = {
        "malformed": isnull(integer_or_digits(message["id"])),
        "unknown_version": ~is_true(version.isin(*MESSAGE_SCHEMAS)),
        "bad_salary": is_present(salary)
        & isnull(integer_or_digits(salary, signed=True)),
    }
    fields = struct(message["id"], json_string(message["title"]), salary)
    latest_schema = MESSAGE_SCHEMAS[max(MESSAGE_SCHEMAS)]
    upgrade_exprs = [
        when(
            col("schema_version") == schema_version,
            fields.try_cast(schema).try_cast(latest_schema),
        )
        for schema_version, schema in MESSAGE_SCHEMAS.items()
    ]
    return (
        with_parsed_json(messages, "raw_payload", "message", ENVELOPE_SCHEMA)
        .withColumn("status", first_matching_label(error_conditions, "ok"))
        .withColumn(
            "schema_version", when(col("status") == "ok", version.try_cast("int"))
        )
        .withColumn("body", coalesce(*upgrade_exprs))
        .selectExpr(
            *messages.columns,
            "status",
            "schema_version",
            "body.id AS job_id",
            "body.title AS job_title_short",
            "body.salary AS salary_year_avg",
        )
    )


def stream_versioned_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Decode versioned JSON messages into the latest schema and return each message's outcome.

    Valid messages go to one table; invalid ones go to a dead-letter table with their raw payload.
    """
    store = TableStore(spark, out_dir)
    raw_stream = table_stream(spark, data_dir, "job_postings_raw", max_files)
    messages = raw_stream.where("payload_format = 'json'").select(
        "raw_id", "raw_payload"
    )
    decoded = decode_messages(messages)
    dead_letters = decoded.where("status != 'ok'").select(
        "raw_id", "status", "raw_payload"
    )
    outputs_by_path = {
        store.path("decoded_messages"): decoded.where("status = 'ok'").drop(
            "raw_payload"
        ),
        store.path("dead_letters"): dead_letters,
    }
    run_available_now(
        spark, [to_parquet_sink(df, path) for path, df in outputs_by_path.items()]
    )
    return union_all(
        [read_parquet_sink(df, path) for path, df in outputs_by_path.items()]
    ).drop("raw_payload")


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stopped_at: datetime = datetime(2024, 3, 30),
) -> DataFrame:
    """Resume a stopped consumer from its committed offsets and report its lag per partition.

    New offsets are committed only after the resumed rows are written, so no rows are skipped.
    """
    store = TableStore(spark, out_dir)
    feed = read_table(spark, data_dir, _FEED_TABLE)
    offsets_table = store.table("consumer_offsets")
    committed_offsets = offsets_table.create_if_missing(
        offsets.get_committed_offsets(
            feed, col("load_timestamp") < timestamp_ntz_literal(stopped_at)
        )
    )
    # The run number advances only on commit, so a retry overwrites the failed attempt's output.
    run_number = offsets_table.notes().get("runs", 0) + 1
    resumed_rows = store.table(f"consumed/run_{run_number}").overwrite(
        offsets.filter_unread(feed, committed_offsets)
    )
    end_offsets = offsets_table.overwrite(
        offsets.advance(committed_offsets, resumed_rows), runs=run_number
    )
    partition_stats = resumed_rows.groupBy("partition_id").agg(
        count("*").alias("resumed_rows"), avg(SALARY_COLUMN).alias("resumed_avg_salary")
    )
    return (
        end_offsets.withColumnRenamed("committed_offset", "end_offset")
        .join(committed_offsets, "partition_id", "left")
        .join(partition_stats, "partition_id", "left")
        .fillna({"committed_offset": offsets.NO_COMMITTED_OFFSET, "resumed_rows": 0})
        .selectExpr(
            "partition_id",
            "committed_offset",
            "end_offset",
            "end_offset - committed_offset AS offset_lag",
            "resumed_rows",
            "resumed_avg_salary",
        )
    )
