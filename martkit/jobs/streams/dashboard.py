"""A long-running streaming job that maintains a dashboard of the last day's postings."""

import logging
import time
from contextlib import AbstractContextManager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.columns import is_true
from martkit.functions.dates import seconds_between
from martkit.jobs.common import SALARY_COLUMN, posted_within
from martkit.operators.joins import lookup_join
from martkit.operators.merge import KeyedTable, partition_by_hash
from martkit.sources import files
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import AS_OF_DATE
from martkit.streaming.running import BatchLog, catch_up, keep_running
from martkit.streaming.sinks import (
    LAST_BATCH_COLUMN,
    for_each_batch,
    make_upsert_writer,
)
from martkit.streaming.sources import FILES_PER_BATCH, table_stream

logger = logging.getLogger(__name__)

TRIGGER_INTERVAL_SECONDS = 5.0

_GROUP_COLUMNS = ["is_counted", "job_title_short"]
_TOTALS_SCHEMA = f"job_title_short string, postings_count bigint, avg_salary double, {LAST_BATCH_COLUMN} bigint"
_ROW_COUNTS_SCHEMA = "input_rows bigint, counted_rows bigint, changed_totals bigint"
_TIMINGS_SCHEMA = """started_at timestamp, duration_seconds double, state_rows bigint,
    first_delivered_ms bigint, mean_delay_seconds double, max_delay_seconds bigint"""


class LiveDashboard:
    """Manages the dashboard's streaming query and its tables in ``store``, readable at any time."""

    def __init__(self, store: TableStore, as_of: date = AS_OF_DATE) -> None:
        self._spark, self._as_of = store.spark, as_of
        self._totals = KeyedTable(
            store, "live_dashboard", partition_by_hash("job_title_short", parts=4)
        )
        self._row_counts = BatchLog(
            store.spark, store.path("live_dashboard_metrics/rows")
        )
        self._timings = BatchLog(
            store.spark, store.path("live_dashboard_metrics/timings")
        )

    def running(
        self, feed: DataFrame, interval_seconds: float = TRIGGER_INTERVAL_SECONDS
    ) -> AbstractContextManager[StreamingQuery]:
        """Run the streaming query over the feed files for the duration of a ``with`` block.

        Excluded rows are aggregated into one extra group, so a batch's row counts can be derived
        from its totals and stored before the batch is committed.
        """
        delay = seconds_between("event_time", "load_timestamp")
        is_counted = is_true(posted_within(1, self._as_of))
        title = when(is_counted, col("job_title_short"))
        totals = (
            feed.select("*", "_metadata.file_modification_time")
            .observe(
                "delays",
                F.min(unix_millis("file_modification_time")).alias(
                    "first_delivered_ms"
                ),
                avg(delay).alias("mean_delay_seconds"),
                F.max(delay).alias("max_delay_seconds"),
            )
            .groupBy(is_counted.alias("is_counted"), title.alias("job_title_short"))
            .agg(
                count("*").alias("postings_count"),
                avg(SALARY_COLUMN).alias("avg_salary"),
            )
        )
        flow = for_each_batch(totals, self._totals, self.write_batch, "update")
        return keep_running(
            self._spark, flow, timedelta(seconds=interval_seconds), self._timings
        )

    def write_batch(self, updated_totals: DataFrame, batch_id: int) -> None:
        """Upsert a batch's ``updated_totals`` and record its row counts. Safe to retry."""
        stored_totals = (
            self._totals.read() if self._totals.exists() else updated_totals.limit(0)
        )
        previous_counts = stored_totals.selectExpr(
            *_GROUP_COLUMNS, "postings_count AS earlier"
        )
        count_delta = col("postings_count") - zeroifnull("earlier")
        row_counts = lookup_join(updated_totals, previous_counts, _GROUP_COLUMNS).agg(
            zeroifnull(F.sum(count_delta)).alias("input_rows"),
            zeroifnull(F.sum(when(col("is_counted"), count_delta))).alias(
                "counted_rows"
            ),
            count_if("is_counted").alias("changed_totals"),
        )
        self._row_counts.add(batch_id, row_counts.first().asDict())
        totals_with_batch_id = updated_totals.withColumn(
            LAST_BATCH_COLUMN, lit(batch_id).cast("bigint")
        )
        make_upsert_writer(self._totals, _GROUP_COLUMNS)(totals_with_batch_id, batch_id)

    def totals(self) -> DataFrame:
        """Return the totals per title, with the ID of the batch that last updated them."""
        if not self._totals.exists():
            return create_literal_df(self._spark, [], _TOTALS_SCHEMA)
        return self._totals.read().where("is_counted").drop("is_counted")

    def metrics(self) -> DataFrame:
        """Return one row per batch with its row counts, duration and latency metrics.

        ``wait_seconds`` is how long the batch's oldest file waited to be processed. The delay
        columns measure the time from a message being sent to its arrival. Spark reports timings
        after committing a batch, so they are null if the process crashed between the two steps.
        """
        wait_seconds = (unix_millis("started_at") - col("first_delivered_ms")) / 1000
        timings = self._timings.read(_TIMINGS_SCHEMA).withColumn(
            "wait_seconds", wait_seconds
        )
        row_counts = self._row_counts.read(_ROW_COUNTS_SCHEMA)
        return row_counts.join(timings.drop("first_delivered_ms"), "batch_id", "left")


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    interval_seconds: float = TRIGGER_INTERVAL_SECONDS,
    stop_file: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the count and mean salary per title for postings since yesterday, until stopped.

    The job polls for new feed files every ``interval_seconds``. Once ``stop_file`` exists, it
    processes the remaining files and returns the dashboard. It can be resumed after either a
    graceful stop or an interruption.
    """
    dashboard = LiveDashboard(TableStore(spark, out_dir), as_of)
    feed = table_stream(spark, data_dir, "job_postings_feed", max_files)
    with dashboard.running(feed, interval_seconds) as query:
        logger.info("the dashboard is running")
        while query.isActive and not (stop_file and files.exists(spark, stop_file)):
            time.sleep(interval_seconds)
        catch_up(query)
    return dashboard.totals().drop(LAST_BATCH_COLUMN)
