"""Change data capture (CDC) extracts, recovery and restores from the postings change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from martkit.functions.columns import first_matching_label
from martkit.functions.dates import timestamp_ntz_literal
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID, read_change_log
from martkit.operators.merge import snapshot_diff
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table


def change_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    last_run: datetime = datetime(2024, 3, 1),
    this_run: datetime = datetime(2024, 3, 31),
) -> DataFrame:
    """Extract each job's latest change between two runs, labelled new, updated or deleted."""
    log = read_change_log(spark, data_dir).after(last_run).until(this_run)
    existing_jobs = read_table(spark, data_dir, "job_postings_fact").selectExpr(
        "job_id", "true AS known"
    )
    change_type = first_matching_label(
        {"deleted": log.is_delete, "updated": col("known")}, "new"
    )
    return (
        log.net_changes()
        .join(existing_jobs, "job_id", "left")
        .select(
            *POSTING_COLUMNS_WITH_ID,
            "changed_at",
            change_type.alias("change_type"),
            "superseded",
        )
    )


def change_log_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    recover_to: datetime = datetime(2024, 3, 31, 18),
) -> DataFrame:
    """Rebuild the fact table as of ``recover_to`` from its backup and the change log."""
    fact = read_table(spark, data_dir, "job_postings_fact")
    backup = fact.where(col("load_timestamp") <= timestamp_ntz_literal(recover_to))
    log = read_change_log(spark, data_dir).until(recover_to)
    origin = expr("if(from_snapshot, 'backup', 'log') AS origin")
    recovered = log.apply_to(backup, "load_timestamp").select(
        *POSTING_COLUMNS_WITH_ID, origin
    )
    return TableStore(spark, out_dir).table("recovered_postings").overwrite(recovered)


def time_travel_restore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    restore_to: datetime = datetime(2024, 3, 9, 23, 59),
) -> DataFrame:
    """Restore the postings to their state before a bad load and return the reverted changes.

    The restored data is written to a separate table, so the current state remains readable.
    """
    log = read_change_log(spark, data_dir)
    store = TableStore(spark, out_dir)
    current = store.table("postings_before_restore").overwrite(log.state())
    restored = store.table("restored_postings").overwrite(log.until(restore_to).state())
    return snapshot_diff(restored, current, ["job_id"]).selectExpr(
        "job_id",
        "diff_type",
        "old.salary_year_avg AS old_salary",
        "new.salary_year_avg AS new_salary",
        "old.job_location AS old_location",
        "new.job_location AS new_location",
    )
