"""Append-only incremental load driven by a high-water mark."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martkit.functions.dates import timestamp_ntz_literal
from martkit.operators.merge import find_missing_rows
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import read_table

INITIAL_HIGH_WATER_MARK = datetime(2024, 1, 1)
STATE_SCHEMA = "run_no int, mark_after timestamp_ntz"

RUN_TIMES = (
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1),
    datetime.max,
)


@dataclass(frozen=True)
class HighWaterMarkLoader:
    """Appends feed rows to ``target`` and records each run's high-water mark in ``state``.

    The mark is committed last, so a run that fails earlier is safe to retry: it reads the same
    rows and skips those above the mark that are already in the target.
    """

    target: Table
    state: Table

    def mark(self) -> datetime:
        """Return the high-water mark: the load timestamp up to which all rows are loaded."""
        saved_mark = self.state.notes().get("mark")
        return (
            datetime.fromisoformat(saved_mark)
            if saved_mark
            else INITIAL_HIGH_WATER_MARK
        )

    def run_no(self) -> int:
        """Return the next run number; an interrupted run keeps its number when retried."""
        return self.state.notes().get("runs", 0) + 1

    def append_rows(self, feed: DataFrame) -> None:
        """Append the rows above the high-water mark that are not already in the target."""
        is_above_mark = col("load_timestamp") > timestamp_ntz_literal(self.mark())
        new_rows = feed.where(is_above_mark).withColumn("run_no", lit(self.run_no()))
        if self.target.exists():
            new_rows = find_missing_rows(
                new_rows, self.target.read().where(is_above_mark), ["feed_id"]
            )
        self.target.append(new_rows)

    def save_mark(self) -> None:
        """Commit the run, advancing the mark to the latest load timestamp if rows were loaded."""
        mark = self.mark()
        loaded_rows = self.target.read().where(
            col("load_timestamp") > timestamp_ntz_literal(mark)
        )
        mark = loaded_rows.agg(F.max("load_timestamp")).first()[0] or mark
        run_state = create_literal_df(
            self.state.spark, [(self.run_no(), mark)], STATE_SCHEMA
        )
        self.state.append(run_state, mark=mark.isoformat(), runs=self.run_no())

    def run(self, feed: DataFrame) -> None:
        """Append the new rows, then commit the high-water mark."""
        self.append_rows(feed)
        self.save_mark()

    def history(self) -> DataFrame:
        """Return each run's loaded row count and the target's cumulative row and job counts."""
        target_df = self.target.read()
        row_counts = target_df.groupBy("run_no").agg(count("*").alias("rows"))
        new_job_counts = (
            target_df.groupBy("job_id")
            .agg(F.min("run_no").alias("run_no"))
            .groupBy("run_no")
            .agg(count("*").alias("jobs"))
        )
        # Unpartitioned windows are safe here because there is only one row per run.
        return (
            self.state.read()
            .join(row_counts, "run_no", "left")
            .join(new_job_counts, "run_no", "left")
            .fillna(0)
            .selectExpr(
                "run_no",
                "rows AS rows_loaded",
                "sum(rows) OVER (ORDER BY run_no) AS target_rows",
                "sum(jobs) OVER (ORDER BY run_no) AS target_jobs",
                "mark_after",
            )
        )


def high_water_mark_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_times: Sequence[datetime] = RUN_TIMES,
    interrupted_run: int = 2,
) -> DataFrame:
    """Run one incremental load per entry in ``run_times``, on the rows that arrived before it.

    To exercise recovery, ``interrupted_run`` stops before committing its mark and is retried.
    Returns the history of all runs.
    """
    store = TableStore(spark, out_dir)
    loader = HighWaterMarkLoader(
        store.table("feed_history"), store.table("feed_history_marks")
    )
    feed = read_table(spark, data_dir, "job_postings_feed")
    for run_time in run_times:
        available_rows = feed.where(
            col("load_timestamp") < timestamp_ntz_literal(run_time)
        )
        if loader.run_no() == interrupted_run:
            loader.append_rows(available_rows)
        loader.run(available_rows)
    return loader.history()
