"""Idempotent merges of the feed into a fact table."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.functions.dates import date_range, start_of_day, timestamp_ntz_literal
from martkit.jobs.common import (
    POSTING_COLUMNS_WITH_ID,
    SALARY_COLUMN,
    get_latest_per_job,
    posted_within,
)
from martkit.operators.checks import UniqueCheck, enforce_checks
from martkit.operators.dedup import keep_last
from martkit.operators.merge import (
    KeyedTable,
    partition_by_id_range,
    upsert,
    upsert_if_newer,
)
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import AS_OF_DATE, read_table

LOOKBACK_DAYS = 2


def merge_lookback(
    target: KeyedTable, feed: DataFrame, run_date: date, *, full_refresh: bool = False
) -> None:
    """Upsert rows in the lookback window loaded by ``run_date``; the first run is a full load."""
    loaded_df = feed.where(
        col("load_timestamp")
        < timestamp_ntz_literal(start_of_day(run_date + timedelta(days=1)))
    )
    if full_refresh or not target.exists():
        target.overwrite(get_latest_per_job(loaded_df))
        return
    recent_df = get_latest_per_job(
        loaded_df.where(posted_within(LOOKBACK_DAYS, run_date))
    )
    target.merge(
        recent_df, partial(upsert, keys=["job_id"], insert_only=["job_posted_date"])
    )


def lookback_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = date(2024, 3, 28),
    as_of: date = AS_OF_DATE,
    full_refresh: bool = False,
) -> DataFrame:
    """Incrementally update a fact table with one run per day and a two-day lookback window.

    Corrections to older postings are missed by design; ``full_refresh`` picks them up.
    """
    target = KeyedTable(
        TableStore(spark, out_dir), "current_postings", partition_by_id_range("job_id")
    )
    feed = read_table(spark, data_dir, "job_postings_feed")
    for run_date in date_range(since, as_of):
        merge_lookback(
            target, feed, run_date, full_refresh=full_refresh and run_date == since
        )
    return target.read()


def merge_if_newer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, attempts: int = 2
) -> DataFrame:
    """Upsert the feed into a copy of the fact table, updating only from strictly newer loads.

    Every attempt after the first is an idempotent retry against the stored result.
    """
    target = TableStore(spark, out_dir).table("newest_postings")
    columns = [*POSTING_COLUMNS_WITH_ID, "load_timestamp"]
    feed = read_table(spark, data_dir, "job_postings_feed").select(*columns, "feed_id")
    merged_df = target.read_or(
        read_table(spark, data_dir, "job_postings_fact").select(*columns)
    )
    merge_keys = ["job_id", "job_posted_date"]
    for _ in range(attempts):
        merged_df = target.overwrite(
            upsert_if_newer(
                merged_df, feed, merge_keys, "load_timestamp", tiebreak=["feed_id"]
            )
        )
    return merged_df


def deterministic_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed deterministically by job and upsert it into a copy of the fact table.

    Rows are ranked by latest posting date, then highest salary. A null never overwrites an
    existing salary.
    """
    target = TableStore(spark, out_dir).table("upserted_postings")
    value_columns = ["job_title_short", SALARY_COLUMN, "job_location"]
    fact = read_table(spark, data_dir, "job_postings_fact")
    current_df = target.read_or(fact).select("job_id", *value_columns)
    enforce_checks(current_df, {"job_id_unique": UniqueCheck(["job_id"])})
    feed = read_table(spark, data_dir, "job_postings_feed")
    deduplicated_df = keep_last(
        feed, ["job_id"], ["job_posted_date", SALARY_COLUMN, "feed_id"], value_columns
    )
    return target.overwrite(
        upsert(
            current_df,
            deduplicated_df,
            ["job_id"],
            keep_if_null=[SALARY_COLUMN],
            action="merge_action",
        )
    )
