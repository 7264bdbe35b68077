"""Salary and posting volume trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    quarter,
    when,
)

from martkit.functions.columns import named, all_not_null
from martkit.functions.dates import month_start
from martkit.functions.numbers import rounded_mean
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.joins import lookup_join
from martkit.operators.ordered import OrderedGroups, first_value, row_number
from martkit.operators.timeseries import (
    fill_gaps,
    find_islands,
    moving_mean,
    trailing_mean,
)
from martkit.sources.warehouse import read_table

PIVOT_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun")


def monthly_salary_pivot(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Pivot each title's mean salary by month (Jan-Jun), with full-year remote/on-site totals."""
    salary = col(SALARY_COLUMN)
    is_remote = col("job_work_from_home")
    monthly_means = {
        month_name: rounded_mean(
            when(F.month("job_posted_date") == month_number, salary), 0
        ).cast("bigint")
        for month_number, month_name in enumerate(PIVOT_MONTHS, start=1)
    }
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .where(col("job_posted_date").between(date(year, 1, 1), date(year, 12, 31)))
        .where(all_not_null(SALARY_COLUMN))
        .groupBy("job_title_short")
        .agg(
            *named(monthly_means),
            count_if(is_remote).alias("remote_count"),
            count_if(~is_remote).alias("onsite_count"),
            F.sum(when(is_remote, salary)).alias("remote_salary_total"),
            F.sum(when(~is_remote, salary)).alias("onsite_salary_total"),
        )
    )


def quarterly_posting_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each title's postings per year, with one column per quarter."""
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .where(all_not_null("job_posted_date"))
        .withColumn(
            "quarter", concat(lit("q"), quarter("job_posted_date").cast("string"))
        )
        .groupBy("job_title_short", F.year("job_posted_date").alias("posted_year"))
        .pivot("quarter", ["q1", "q2", "q3", "q4"])
        .count()
        .fillna(0)
    )


def rolling_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a per-title running count and moving average, and the overall 7-day average salary."""
    title_col = "job_title_short"
    date_col = "job_posted_date"
    postings = read_table(spark, data_dir, "job_postings_fact")
    dated_postings = postings.where(all_not_null(date_col)).select(
        "job_id", title_col, date_col, SALARY_COLUMN
    )
    numbered_postings = OrderedGroups.of(
        dated_postings, [title_col], [date_col, "job_id"]
    ).scan(
        dated_postings,
        cumulative_postings=row_number(),
        first_salary=first_value(SALARY_COLUMN),
    )
    moving_averages = moving_mean(
        numbered_postings,
        [title_col],
        "cumulative_postings",
        SALARY_COLUMN,
        30,
        "avg_last_30_rows",
    )
    salary = col(SALARY_COLUMN).cast("decimal(19,0)")
    market_averages = trailing_mean(
        dated_postings, [], date_col, salary, 7, "market_7day_avg"
    )
    return lookup_join(moving_averages, market_averages, [date_col]).drop(SALARY_COLUMN)


def month_over_month_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's monthly mean salary with its previous month that had postings."""
    title_window = Window.partitionBy("job_title_short").orderBy("month_start")
    prior_salary = lag("avg_salary").over(title_window)
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .where(all_not_null(SALARY_COLUMN, "job_posted_date"))
        .groupBy("job_title_short", month_start("job_posted_date").alias("month_start"))
        .agg(
            count("*").alias("posting_count"),
            rounded_mean(SALARY_COLUMN, 2).cast("decimal(22,2)").alias("avg_salary"),
        )
        .select(
            "job_title_short",
            "month_start",
            "posting_count",
            F.sum("posting_count").over(title_window).alias("running_total"),
            "avg_salary",
            prior_salary.alias("prior_month_salary"),
            (col("avg_salary") - prior_salary)
            .cast("decimal(22,2)")
            .alias("mom_change"),
        )
    )


def remote_salary_grid(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Report remote salaries for every location and month of ``year``, filling gaps with zeros."""
    start_month = date(year, 1, 1)
    end_month = date(year, 12, 1)
    postings = read_table(spark, data_dir, "job_postings_fact")
    remote_postings = postings.where(
        col("job_work_from_home") & (col("job_posted_date") >= start_month)
    )
    month = month_start("job_posted_date").alias("month_start")
    monthly_stats = remote_postings.groupBy(month, "job_location").agg(
        count(SALARY_COLUMN).alias("job_count"), avg(SALARY_COLUMN).alias("avg_salary")
    )
    filled_stats = fill_gaps(
        monthly_stats,
        "month_start",
        start_month,
        end_month,
        {"job_count": 0, "avg_salary": 0},
        members=remote_postings.select("job_location").distinct(),
        step="month",
    )
    return filled_stats.select(*monthly_stats.columns)


def posting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's streaks of consecutive days with postings (gaps and islands)."""
    postings_with_location = read_table(spark, data_dir, "job_postings_fact").where(
        all_not_null("job_location")
    )
    streaks = find_islands(postings_with_location, ["job_location"], "job_posted_date")
    return streaks.withColumnRenamed("row_count", "total_postings")
