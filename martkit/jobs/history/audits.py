"""Bitemporal salary history, as-of queries and daily snapshots of open postings."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    last_day,
    least,
    lit,
    max_by,
    struct,
    when,
)

from martkit.functions.dates import start_of_day, timestamp_ntz_literal, month_start
from martkit.jobs.common import SALARY_COLUMN, read_change_log
from martkit.operators.bitemporal import bitemporal_apply, bitemporal_as_of
from martkit.operators.changelog import ChangeLog
from martkit.operators.history import daily_snapshots
from martkit.operators.joins import lookup_join
from martkit.operators.merge import KeyedTable, partition_by_id_range, find_missing_rows
from martkit.plans.lineage import materialise
from martkit.sources.tables import TableStore, Table, use_concurrent_writers
from martkit.sources.warehouse import AS_OF_DATE, read_table

HIGH_SALARY_THRESHOLD = 150_000


def bitemporal_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the bitemporal salary table, where corrections close versions but never delete them."""
    history = bitemporal_apply(
        read_change_log(spark, data_dir, [SALARY_COLUMN]), "effective_date"
    )
    return TableStore(spark, out_dir).table("salary_history").overwrite(history)


def update_history(history: KeyedTable, applied_changes: Table, log: ChangeLog) -> None:
    """Rebuild the history of jobs with unapplied changes, then record those changes as applied.

    A late-arriving change belongs in the middle of its job's history, so a timestamp cannot serve
    as a high-water mark. If a run fails between the two writes, the retry replays the same jobs.
    """
    new_changes = log.entries.select("change_id", "job_id")
    new_changes = materialise(
        find_missing_rows(
            new_changes, applied_changes.read_or(new_changes.limit(0)), ["change_id"]
        )
    )
    affected_jobs = new_changes.select("job_id").distinct()
    affected_log = log.with_entries(
        lookup_join(log.entries, affected_jobs, ["job_id"], "left_semi")
    )
    replayed = bitemporal_apply(affected_log, "effective_date")
    if history.exists():
        history.merge(
            affected_jobs,
            lambda existing, _: find_missing_rows(
                existing, affected_jobs, ["job_id"]
            ).union(replayed),
        )
    else:
        history.overwrite(replayed)
    applied_changes.append(new_changes.select("change_id"))


def salaries_as_believed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    valid_at: date = date(2024, 2, 15),
    known_at: datetime = datetime(2024, 3, 15),
    first_built: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return each job's salary at valid time ``valid_at``, as of system time ``known_at``.

    The initial load builds the history as of ``first_built``. Later updates are incremental and
    replay only the jobs with new changes.
    """
    log = read_change_log(spark, data_dir, [SALARY_COLUMN])
    store = TableStore(spark, out_dir)
    history = KeyedTable(
        store, "maintained_salary_history", partition_by_id_range("job_id")
    )
    applied_changes = store.table("maintained_salary_history_changes")
    if not applied_changes.exists():
        update_history(history, applied_changes, log.until(first_built))
    update_history(history, applied_changes, log)
    as_of_df = bitemporal_as_of(history.read(), valid_at, known_at)
    return as_of_df.select("job_id", SALARY_COLUMN, "valid_from")


def salary_as_known(
    spark: SparkSession, data_dir: str, *, audit_date: date = date(2024, 3, 15)
) -> DataFrame:
    """Compare each job's salary on ``audit_date`` as known at the start of that day and now."""
    log = read_change_log(spark, data_dir).where(col("effective_date") <= audit_date)
    sort_key = struct(*log.order)
    # The struct distinguishes a job with a null salary from one that did not exist (null struct).
    state = when(~log.is_delete, struct(col(SALARY_COLUMN).alias("salary")))

    def get_latest_state(is_known: Column) -> Column:
        return max_by(state, when(is_known, sort_key))

    job_states = log.entries.groupBy("job_id").agg(
        get_latest_state(
            col(log.time) <= timestamp_ntz_literal(start_of_day(audit_date))
        ).alias("earlier"),
        get_latest_state(lit(True)).alias("latest"),
    )
    fact = read_table(spark, data_dir, "job_postings_fact").select(
        "job_id", SALARY_COLUMN
    )
    return job_states.join(fact, "job_id", "left").selectExpr(
        "job_id",
        "earlier IS NOT NULL AS existed_then",
        "earlier.salary AS salary_then",
        "latest IS NOT NULL AS existed_now",
        "latest.salary AS salary_now",
        "earlier IS DISTINCT FROM latest AS corrected",
        "coalesce(latest.salary, salary_year_avg) AS salary_final",
    )


def daily_open_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = date(2024, 1, 1),
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Write a daily snapshot of open postings and return monthly metrics per title.

    The open posting count is semi-additive: summing it over days gives job-days, so the other
    measures use only the last day of the month.
    """
    snapshots = daily_snapshots(read_change_log(spark, data_dir), since, as_of)
    table = TableStore(spark, out_dir).table("open_postings_daily", "month_start")
    num_months = 12 * (as_of.year - since.year) + as_of.month - since.month + 1
    # Each task explodes its changes into one row per day, far more than it can sort in memory.
    with use_concurrent_writers(spark, num_months):
        stored_snapshots = table.overwrite(
            snapshots.withColumn("month_start", month_start("snapshot_date"))
        )
    is_month_end = col("snapshot_date") == least(last_day("month_start"), lit(as_of))
    return stored_snapshots.groupBy("month_start", "job_title_short").agg(
        count("*").alias("job_days"),
        count_if(is_month_end).alias("open_at_month_end"),
        count_if(is_month_end & (col(SALARY_COLUMN) > HIGH_SALARY_THRESHOLD)).alias(
            "high_pay_at_month_end"
        ),
        F.sum(when(is_month_end, col(SALARY_COLUMN))).alias("salary_at_month_end"),
    )
