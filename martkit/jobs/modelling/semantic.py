"""Semantic layer defining the salary metrics shared by all reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from martkit.functions.columns import all_not_null
from martkit.functions.numbers import rounded_mean
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.metrics import Metric, Percentile, cube, metric_query, rollup
from martkit.sources.warehouse import read_table


def get_salary_metrics() -> dict[str, Metric]:
    """Return the standard metric definitions for postings with a non-null salary."""
    positive_salary = when(col(SALARY_COLUMN) > 0, col(SALARY_COLUMN))
    return {
        "posting_count": count("*"),
        "avg_salary": rounded_mean(positive_salary, 2).cast("double"),
        "median_salary": Percentile(SALARY_COLUMN, 0.5),
        "latest_posting_date": F.max("job_posted_date"),
    }


def semantic_metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary metrics by location, by remote status, by both and as a grand total."""
    salaried_postings = read_table(spark, data_dir, "job_postings_fact").where(
        all_not_null(SALARY_COLUMN)
    )
    aggregates = metric_query(
        salaried_postings,
        get_salary_metrics(),
        cube(["job_location", "job_work_from_home"]),
    )
    return aggregates.withColumnsRenamed(
        {
            "job_location_totalled": "is_location_total",
            "job_work_from_home_totalled": "is_remote_total",
        }
    )


def salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up salary metrics and range by title and location, with subtotals and a grand total."""
    salaried_postings = read_table(spark, data_dir, "job_postings_fact").where(
        all_not_null(SALARY_COLUMN)
    )
    metrics = {
        **get_salary_metrics(),
        "min_salary": F.min(SALARY_COLUMN),
        "max_salary": F.max(SALARY_COLUMN),
    }
    return metric_query(
        salaried_postings, metrics, rollup(["job_title_short", "job_location"])
    )
