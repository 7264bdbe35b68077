"""Streaming jobs that join applications to their job postings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from martkit.functions.columns import is_true
from martkit.functions.dates import interval_literal
from martkit.jobs.common import SALARY_COLUMN, read_change_log
from martkit.operators.changelog import ChangeLog
from martkit.operators.joins import broadcast_if_small, union_all
from martkit.operators.merge import (
    KeyedTable,
    partition_by_id_range,
    partition_by_period,
)
from martkit.plans.lineage import cached
from martkit.sources.tables import TableStore
from martkit.streaming.event_time import (
    LatenessPolicy,
    around,
    from_clock_time,
    interval_join,
)
from martkit.streaming.running import StreamingFlow, run_available_now
from martkit.streaming.salting import SaltingConfig
from martkit.streaming.sinks import for_each_batch
from martkit.streaming.sources import FILES_PER_BATCH, ReplayableStream, table_stream
from martkit.streaming.stragglers import MicroBatch, for_each_batch_with_late_rows

APPLICATION_WINDOW = timedelta(days=7)
MATCH_GRACE_PERIOD = timedelta(days=1)
APPLICATION_LATENESS = LatenessPolicy(
    "event_timestamp", "received_at", MATCH_GRACE_PERIOD
)
POSTING_LATENESS = LatenessPolicy("event_time", "load_timestamp", MATCH_GRACE_PERIOD)

_JOB_DETAIL_COLUMNS = ("job_title_short", SALARY_COLUMN, "job_work_from_home")
_CANDIDATE_JOB_KEY = ("candidate_id", "job_id")
_MESSAGE_COLUMNS = ("feed_id", "job_id", "job_title_short", SALARY_COLUMN)


def enrich_applications(
    events: DataFrame, change_log: ChangeLog, table: KeyedTable
) -> StreamingFlow:
    """Write each application once, enriched with job details if the job was open at the time."""
    posted_at = col("job_posted_date").cast("timestamp_ntz")
    in_window = col("event_timestamp").between(
        posted_at, posted_at + interval_literal(APPLICATION_WINDOW)
    )
    is_matched = is_true(col("existed") & in_window)
    detail_columns = [
        when(is_matched, col(name)).alias(name) for name in _JOB_DETAIL_COLUMNS
    ]

    def write_batch(batch: DataFrame, _: int) -> None:
        job_ids = broadcast_if_small(batch.select("job_id").distinct())
        filtered_log = change_log.with_entries(
            change_log.entries.join(job_ids, "job_id", "left_semi")
        )
        enriched = filtered_log.attach_to(
            batch, "event_timestamp", drop_copies=True
        ).select(
            "event_id",
            "job_id",
            "candidate_id",
            is_matched.alias("matched"),
            *detail_columns,
        )
        with cached(enriched):
            table.append_missing(enriched, ["event_id"])

    applications = events.where("event_type = 'apply'")
    return for_each_batch(
        applications.select("event_id", *_CANDIDATE_JOB_KEY, "event_timestamp"),
        table,
        write_batch,
    )


def stream_application_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Enrich streamed applications with the job's point-in-time title, salary and remote status."""
    events = table_stream(spark, data_dir, "candidate_events", max_files)
    change_log = read_change_log(
        spark, data_dir, [*_JOB_DETAIL_COLUMNS, "job_posted_date"]
    )
    table = KeyedTable(
        TableStore(spark, out_dir),
        "enriched_applications",
        partition_by_id_range("event_id"),
    )
    run_available_now(spark, [enrich_applications(events, change_log, table)])
    return table.read()


def match_applications(
    events: DataFrame, feed: DataFrame, salting: SaltingConfig
) -> DataFrame:
    """Join each application to its job's feed messages from the preceding seven days.

    The inputs must be both streaming or both static. A hot key may be caused by duplicates of a
    single application, so hot jobs are deduplicated only within each input partition and their
    matches may contain duplicates.
    """
    applications = (
        APPLICATION_LATENESS.punctual(
            events.where("event_type = 'apply'"), "applied_at"
        )
        .select("event_id", *_CANDIDATE_JOB_KEY, "applied_at")
        .withColumn(
            "copy", xxhash64("event_id", salting.one_salt(spark_partition_id()))
        )
        .dropDuplicates(["event_id", "copy", "applied_at"])
    )
    postings = POSTING_LATENESS.punctual(feed, "posted_at").select(
        *_MESSAGE_COLUMNS, "posted_at"
    )
    matches = interval_join(
        applications,
        postings,
        ["job_id"],
        event_clock="applied_at",
        trigger_clock="posted_at",
        within=APPLICATION_WINDOW,
        spread_by="copy",
        salting=salting,
    )
    return matches.select(
        "event_id",
        "feed_id",
        "job_id",
        "candidate_id",
        "job_title_short",
        SALARY_COLUMN,
    )


def write_matches(
    events: ReplayableStream,
    feed: ReplayableStream,
    matches_table: KeyedTable,
    late_messages_table: KeyedTable,
) -> StreamingFlow:
    """Write each match exactly once, regardless of the order in which the input files arrive.

    Rows behind the watermark are joined against the stored input, because their matches have been
    evicted from the join state. Such feed messages are also saved to ``late_messages_table``,
    since matching applications may still arrive.
    """
    events = events.transform(lambda df: df.where("event_type = 'apply'"))
    feed = feed.transform(
        lambda df: df.select(*_MESSAGE_COLUMNS, "event_time", "load_timestamp")
    )
    salting = SaltingConfig.declared(matches_table.root, events.stored(), ["job_id"])
    join_window = APPLICATION_WINDOW

    def write_batch(batch: MicroBatch) -> None:
        late_applications = batch.stragglers["application"]
        late_messages = batch.stragglers["message"]
        match_dfs = [batch.results]
        if not late_applications.isEmpty():
            rows_in_range = around(
                feed.stored(),
                "event_time",
                late_applications,
                "event_timestamp",
                join_window,
            )
            match_dfs.append(
                match_applications(late_applications, rows_in_range, salting)
            )
        if not late_messages.isEmpty():
            late_messages_table.append_missing(late_messages, ["feed_id"])
        if late_messages_table.exists():
            is_window_open = col("event_time") >= from_clock_time(
                batch.watermark
            ) - interval_literal(join_window)
            late_messages = late_messages.unionByName(
                late_messages_table.read().where(is_window_open)
            )
            rows_in_range = around(
                events.stored(),
                "event_timestamp",
                late_messages,
                "event_time",
                join_window,
            )
            match_dfs.append(match_applications(rows_in_range, late_messages, salting))
        with cached(union_all(match_dfs).distinct()) as batch_matches:
            matches_table.append_missing(batch_matches, ["event_id", "feed_id"])

    inputs = {
        "application": (events.stream, APPLICATION_LATENESS),
        "message": (feed.stream, POSTING_LATENESS),
    }
    matches = match_applications(events.stream, feed.stream, salting)
    return for_each_batch_with_late_rows(matches, inputs, matches_table, write_batch)


def stream_application_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join the application and posting streams, keeping state only for rows that can still match.

    Jobs detected as hot keys on the first run are salted to spread their applications across
    all tasks.
    """
    store = TableStore(spark, out_dir)
    events = ReplayableStream.of_table(spark, data_dir, "candidate_events", max_files)
    feed = ReplayableStream.of_table(spark, data_dir, "job_postings_feed", max_files)
    matches_table = KeyedTable(
        store, "application_matches", partition_by_id_range("event_id")
    )
    late_messages_table = KeyedTable(
        store, "straggling_messages", partition_by_period("event_time")
    )
    run_available_now(
        spark, [write_matches(events, feed, matches_table, late_messages_table)]
    )
    return matches_table.read()
