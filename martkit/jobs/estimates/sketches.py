"""Approximate aggregations that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, to_date

from martkit.functions.columns import all_not_null
from martkit.functions.dates import month_start
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.sketches import (
    approx_percentiles,
    distinct_sketch,
    heavy_hitters,
    merged_distinct_count,
)
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

PERCENTILES = (25, 50, 75, 95, 99)


def approx_candidate_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct candidates per event type, by month and overall, from daily sketches.

    Distinct counts are not additive, but sketches can be merged without rescanning the events.
    """
    daily_sketches = (
        read_table(spark, data_dir, "candidate_events")
        .where(all_not_null("candidate_id", "event_timestamp"))
        .groupBy("event_type", to_date("event_timestamp").alias("event_date"))
        .agg(
            count("*").alias("event_rows"),
            distinct_sketch("candidate_id").alias("candidates"),
        )
    )
    stored_sketches = (
        TableStore(spark, out_dir)
        .table("daily_candidate_sketches")
        .overwrite(daily_sketches)
    )
    monthly_keys = ["event_type", "month_start"]
    return (
        stored_sketches.withColumn("month_start", month_start("event_date"))
        .groupingSets([monthly_keys, ["event_type"]], *monthly_keys)
        .agg(
            F.sum("event_rows").alias("event_rows"),
            merged_distinct_count("candidates").alias("approx_candidates"),
        )
    )


def approx_market_breadth(
    spark: SparkSession, data_dir: str, *, error: float = 0.02
) -> DataFrame:
    """Estimate distinct employers and locations per title without shuffling the raw values."""
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .groupBy("job_title_short")
        .agg(
            count("*").alias("posting_count"),
            approx_count_distinct("company_id", error).alias("approx_employers"),
            approx_count_distinct("job_location", error).alias("approx_locations"),
        )
    )


def approx_salary_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each title's salary percentiles in a single pass."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    estimates = approx_percentiles(
        postings, ["job_title_short"], SALARY_COLUMN, PERCENTILES, rank_error
    )
    return estimates.selectExpr(
        "job_title_short",
        "pct",
        "value_count AS salary_count",
        "estimate AS approx_salary",
    )


def event_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the jobs and candidates that each account for more than ``share`` of all events."""
    events = read_table(spark, data_dir, "candidate_events")
    return heavy_hitters(events, ["job_id", "candidate_id"], share)
