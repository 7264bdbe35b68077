"""Slowly changing dimensions (SCD types 2 and 3) for job postings."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.functions.dates import timestamp_ntz_literal
from martkit.jobs.common import SALARY_COLUMN, get_latest_per_job, read_change_log
from martkit.operators.history import (
    to_open_versions,
    scd2_apply,
    scd2_build,
    scd3_build,
)
from martkit.operators.joins import union_with_label
from martkit.session import run_concurrently
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

SNAPSHOT_TIMES = (datetime(2024, 2, 1), datetime(2024, 3, 1), datetime(2024, 4, 1))

_TRACKED_COLUMNS = ("job_title_short", "job_location")
# Change detection columns per strategy: a newer row counts as a change if any of them differs.
SNAPSHOT_STRATEGIES = {"timestamp": None, "check": _TRACKED_COLUMNS}


def scd2_job_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD type 2 job dimension from the change log, with one row per job version."""
    tracked_columns = [
        "job_title_short",
        SALARY_COLUMN,
        "job_work_from_home",
        "job_location",
    ]
    dimension = scd2_build(read_change_log(spark, data_dir, tracked_columns))
    return TableStore(spark, out_dir).table("job_history").overwrite(dimension)


def scd2_snapshot_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    snapshot_times: Sequence[datetime] = SNAPSHOT_TIMES,
) -> DataFrame:
    """Maintain one SCD type 2 dimension per strategy from monthly snapshots of the feed.

    'timestamp' treats every newer load as a change; 'check' compares title and location.
    """
    store = TableStore(spark, out_dir)
    columns = [*_TRACKED_COLUMNS, "load_timestamp"]
    feed = read_table(spark, data_dir, "job_postings_feed")
    fact = read_table(spark, data_dir, "job_postings_fact").select("job_id", *columns)
    # Skip rows already in the previous snapshot, since they cannot change the dimension again.
    loaded_at = col("load_timestamp")
    increments = [
        feed.where(
            (loaded_at >= timestamp_ntz_literal(start))
            & (loaded_at < timestamp_ntz_literal(end))
        )
        for start, end in pairwise([datetime.min, *sorted(snapshot_times)])
    ]
    snapshots = [get_latest_per_job(increment, columns) for increment in increments]

    def apply_snapshots(strategy: str) -> DataFrame:
        table = store.table(f"job_snapshots_by_{strategy}")
        dimension = table.read_or(to_open_versions(fact, "load_timestamp"))
        for snapshot in snapshots:
            dimension = table.overwrite(
                scd2_apply(
                    dimension,
                    snapshot,
                    ["job_id"],
                    "load_timestamp",
                    SNAPSHOT_STRATEGIES[strategy],
                )
            )
        return dimension

    dimensions = run_concurrently(
        spark, *(partial(apply_snapshots, strategy) for strategy in SNAPSHOT_STRATEGIES)
    )
    return union_with_label(
        "strategy", dict(zip(SNAPSHOT_STRATEGIES, dimensions, strict=True))
    )


def scd3_previous_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's current and previous location, and when and how often it changed."""
    log = read_change_log(spark, data_dir)
    dimension = scd3_build(
        log.entries.where(~log.is_delete), log.keys, log.order, "job_location"
    )
    return dimension.withColumnsRenamed(
        {"current_value": "current_location", "previous_value": "previous_location"}
    )
