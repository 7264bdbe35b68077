"""Constants and helpers shared across jobs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from martkit.functions.numbers import percentage, rounded_mean
from martkit.operators.changelog import ChangeLog
from martkit.operators.dedup import keep_last
from martkit.sources.warehouse import POSTING_COLUMNS, read_table

SALARY_COLUMN = "salary_year_avg"

# The posting columns written by most loads.
POSTING_COLUMNS_WITH_ID = ("job_id", *POSTING_COLUMNS)

# Later arrivals supersede earlier ones, with the feed's row number as the tiebreaker.
ARRIVAL_ORDER = ("load_timestamp", "feed_id")


def get_latest_per_job(
    feed_df: DataFrame, value_columns: Sequence[str] = POSTING_COLUMNS
) -> DataFrame:
    """Return ``job_id`` and ``value_columns`` from the latest feed record for each job."""
    return keep_last(feed_df, ["job_id"], ARRIVAL_ORDER, value_columns)


def read_change_log(
    spark: SparkSession, data_dir: str, value_columns: Sequence[str] = POSTING_COLUMNS
) -> ChangeLog:
    """Read the posting system's change log, tracking ``value_columns``."""
    return ChangeLog(
        read_table(spark, data_dir, "job_change_log"), ["job_id"], value_columns
    )


def read_payloads(spark: SparkSession, data_dir: str, payload_format: str) -> DataFrame:
    """Read the raw payloads of one format: 'csv', 'json' or 'page'."""
    raw_df = read_table(spark, data_dir, "job_postings_raw")
    return raw_df.where(col("payload_format") == payload_format)


def with_geocoding(
    df: DataFrame,
    geocoding_df: DataFrame,
    *columns: str,
    location: str = "job_location"
) -> DataFrame:
    """Left join geocoding ``columns`` on an exact ``location`` match; unmatched rows get nulls."""
    lookup_df = geocoding_df.select(col("location_raw").alias(location), *columns)
    return df.join(lookup_df, location, "left").select(*df.columns, *columns)


def posted_within(days: int, as_of: date) -> Column:
    """Check whether a posting is at most ``days`` old. Future dates pass; null dates yield null."""
    return col("job_posted_date") >= as_of - timedelta(days=days)


def mean_salary(places: int) -> Column:
    """Compute the mean salary, rounded half away from zero; a bigint if ``places`` is 0."""
    return rounded_mean(SALARY_COLUMN, places).cast("double" if places else "bigint")


def remote_percentage() -> Column:
    """Compute the percentage of postings that are remote, rounded to one decimal place."""
    return percentage(count_if("job_work_from_home"), count("*"), 1).cast("double")
