"""Daily data quality metrics that detect silent load failures."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    to_date,
    try_divide,
)

from martkit.functions.columns import (
    any_of,
    first_matching_label,
    is_true,
    named,
    all_not_null,
)
from martkit.functions.dates import (
    MICROSECOND,
    interval_literal,
    start_of_day,
    timestamp_ntz_literal,
)
from martkit.functions.numbers import percentage
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.quantiles import describe_distribution
from martkit.operators.timeseries import detect_anomalies, fill_gaps, with_lagged_values
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import (
    AS_OF_DATE,
    MAX_PLAUSIBLE_SALARY,
    MIN_PLAUSIBLE_SALARY,
    read_table,
)

# Minimum percentage that a daily load must reach on each quality dimension.
QUALITY_TARGETS = {
    "completeness_pct": 95,
    "validity_pct": 98,
    "consistency_pct": 90,
    "timeliness_pct": 85,
}

CHECK_TIME = timedelta(hours=6)
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=36)
MIN_DAILY_ROWS = 100

BASELINE_DAYS = 28
BASELINE_DEVIATIONS = 3


def quality_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each day's feed for completeness, validity, consistency, timeliness and uniqueness."""
    total_count = count("*")

    def pct_matching(condition: Column, denominator: Column = total_count) -> Column:
        return percentage(count_if(condition), denominator, 2).cast("double")

    is_valid_salary = col(SALARY_COLUMN).between(
        MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY
    )
    metrics = {
        "total_records": total_count,
        "completeness_pct": pct_matching(isnotnull(SALARY_COLUMN)),
        "validity_pct": pct_matching(is_valid_salary, count(SALARY_COLUMN)),
        "consistency_pct": pct_matching(col("job_location").rlike(r"\A[A-Z]{2}\z")),
        "timeliness_pct": pct_matching(
            datediff("load_timestamp", "job_posted_date") <= 2
        ),
        "duplicate_job_ids": total_count - count_distinct("job_id"),
    }
    is_below_target = any_of(
        col(name) < target for name, target in QUALITY_TARGETS.items()
    )
    scorecard = (
        read_table(spark, data_dir, "job_postings_feed")
        .groupBy(to_date("load_timestamp").alias("check_date"))
        .agg(*named(metrics))
        .withColumn(
            "breached", is_true(is_below_target | (col("duplicate_job_ids") > 0))
        )
    )
    return TableStore(spark, out_dir).table("quality_scorecard").overwrite(scorecard)


def _get_distinct_sources(feed: DataFrame) -> DataFrame:
    return feed.select("job_source").dropna().distinct()


def _compute_source_stats_per_check(
    feed: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``latest_load`` and the ``recent_jobs`` count per job board and check date.

    Each row is assigned to the first check after it was loaded, which avoids joining it to every
    check date.
    """
    load_ts = col("load_timestamp")
    first_check_date = date_add(
        to_date(load_ts - interval_literal(CHECK_TIME + MICROSECOND)), 1
    )
    keys = ["job_source", "check_date"]
    latest_loads = (
        feed.withColumn("check_date", greatest(first_check_date, lit(start_date)))
        .groupBy(*keys)
        .agg(F.max(load_ts).alias("latest_load"))
    )
    candidate_check_dates = array("job_posted_date", date_add("job_posted_date", 1))
    recent_job_counts = (
        feed.withColumn("check_date", explode(candidate_check_dates))
        .where(
            (col("check_date") >= first_check_date)
            & col("check_date").between(start_date, end_date)
        )
        .groupBy(*keys)
        .agg(count_distinct("job_id").alias("recent_jobs"))
    )
    running_window = Window.partitionBy("job_source").orderBy("check_date")
    return (
        fill_gaps(
            latest_loads,
            "check_date",
            start_date,
            end_date,
            {},
            members=_get_distinct_sources(feed),
        )
        .withColumn("latest_load", F.max("latest_load").over(running_window))
        .join(recent_job_counts, keys, "left")
        .fillna({"recent_jobs": 0})
    )


def freshness_sla(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = date(2024, 1, 1),
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Record whether each job board met its freshness and volume SLAs at 06:00 each day."""
    feed = read_table(spark, data_dir, "job_postings_feed")
    checked_at = col("check_date").cast("timestamp_ntz") + interval_literal(CHECK_TIME)
    data_age = checked_at - col("latest_load")
    job_count = col("recent_jobs")
    freshness_rules = {
        "pass": data_age <= interval_literal(WARN_AFTER),
        "warn": data_age <= interval_literal(ERROR_AFTER),
    }
    breach_rules = {
        "no_data": isnull(data_age),
        "stale": job_count == 0,
        "low_volume": job_count < MIN_DAILY_ROWS,
    }
    results = _compute_source_stats_per_check(
        feed, since, as_of + timedelta(days=1)
    ).select(
        "job_source",
        "check_date",
        "latest_load",
        first_matching_label(freshness_rules, "error").alias("freshness"),
        job_count,
        first_matching_label(breach_rules, "ok").alias("sla_status"),
    )
    return TableStore(spark, out_dir).table("freshness_checks").overwrite(results)


def daily_load_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2022, 1, 1),
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Flag days with a low row count, a large day-over-day volume drop, or invalid salaries."""
    lookback_start = since - timedelta(days=1)
    daily_stats = (
        read_table(spark, data_dir, "job_postings_fact")
        .where(col("job_posted_date").between(lookback_start, as_of))
        .groupBy(col("job_posted_date").alias("posting_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(SALARY_COLUMN)).alias("null_salaries"),
            count_if(col(SALARY_COLUMN) == 0).alias("zero_salaries"),
            F.min(SALARY_COLUMN).alias("min_salary"),
        )
    )
    fill_values = dict.fromkeys(["row_count", "null_salaries", "zero_salaries"], 0)
    filled_stats = fill_gaps(
        daily_stats, "posting_date", lookback_start, as_of, fill_values
    )
    row_count = col("row_count")
    previous_count = col("previous_count")
    pct_drop = try_divide(100 * (previous_count - row_count), previous_count)
    salary_rules = {
        "nulls": 100 * col("null_salaries") > 5 * row_count,
        "zeros": 100 * col("zero_salaries") > 2 * row_count,
        "low_minimum": col("min_salary") < 15_000,
    }
    return (
        with_lagged_values(
            filled_stats, [], "posting_date", 1, {"row_count": "previous_count"}
        )
        .where(col("posting_date") >= since)
        .select(
            "posting_date",
            row_count,
            previous_count,
            (row_count < MIN_DAILY_ROWS).alias("low_count"),
            pct_drop.alias("pct_drop"),
            first_matching_label(
                {"block": pct_drop > 30, "warn": pct_drop > 20}, "ok"
            ).alias("volume_status"),
            "null_salaries",
            "zero_salaries",
            "min_salary",
            first_matching_label(salary_rules, "ok").alias("salary_status"),
        )
    )


def salary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose median salary fell over 20% week over week or whose null rate exceeds 10%."""
    dated_postings = read_table(spark, data_dir, "job_postings_fact").where(
        all_not_null("job_posted_date")
    )
    percentiles = {"median_salary": 0.5, "p95_salary": 0.95}
    daily_stats = describe_distribution(
        dated_postings, ["job_posted_date"], SALARY_COLUMN, percentiles
    )
    null_count = col("row_count") - col("value_count")
    lagged_stats = with_lagged_values(
        daily_stats, [], "job_posted_date", 7, {"median_salary": "week_ago_median"}
    )
    return lagged_stats.select(
        "job_posted_date",
        *percentiles,
        (null_count / col("row_count")).alias("null_share"),
        "week_ago_median",
        is_true(5 * col("median_salary") < 4 * col("week_ago_median")).alias(
            "median_alert"
        ),
        (10 * null_count > col("row_count")).alias("null_alert"),
    )


def baseline_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2024, 1, 15),
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Flag daily volume anomalies for each job board against its trailing four-week baseline."""
    feed = read_table(spark, data_dir, "job_postings_feed")
    baseline_start = since - timedelta(days=BASELINE_DAYS)
    daily_counts = (
        feed.where(
            col("load_timestamp") >= timestamp_ntz_literal(start_of_day(baseline_start))
        )
        .groupBy("job_source", to_date("load_timestamp").alias("load_date"))
        .agg(count("*").alias("row_count"))
    )
    filled_counts = fill_gaps(
        daily_counts,
        "load_date",
        baseline_start,
        as_of,
        {"row_count": 0},
        members=_get_distinct_sources(feed),
    )
    flagged_counts = detect_anomalies(
        filled_counts,
        ["job_source"],
        "load_date",
        "row_count",
        BASELINE_DAYS,
        BASELINE_DEVIATIONS,
    )
    return flagged_counts.where(col("load_date") >= since)
