"""Tables and reports for dashboards and analysts."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from martkit.jobs.common import (
    SALARY_COLUMN,
    mean_salary,
    posted_within,
    remote_percentage,
)
from martkit.operators.joins import union_with_label
from martkit.plans.lineage import cached
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import AS_OF_DATE, read_table

logger = logging.getLogger(__name__)

MAX_DAILY_DROP_PERCENT = 20


def publish_daily(store: TableStore, name: str, df: DataFrame, day: date) -> DataFrame:
    """Publish one day's output with its file list and row count as metadata.

    Log a warning if the row count fell by more than ``MAX_DAILY_DROP_PERCENT`` day over day.
    """
    table = store.table(f"{name}/{day}")
    staged_version = table.stage(df)
    staged_df = table.read(staged_version)
    row_count = staged_df.count()
    table.publish(
        staged_version, row_count=row_count, files=sorted(staged_df.inputFiles())
    )
    previous_count = (
        store.table(f"{name}/{day - timedelta(days=1)}").notes().get("row_count", 0)
    )
    if 100 * (previous_count - row_count) > MAX_DAILY_DROP_PERCENT * previous_count:
        logger.warning(
            "%s fell from %d rows to %d on %s", name, previous_count, row_count, day
        )
    return table.read()


def job_market_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    attempts: int = 2,
) -> DataFrame:
    """Publish posting count, average salary and remote percentage per title for the last 90 days.

    Each attempt writes to its own directory, so readers see the complete output of exactly one.
    """
    store = TableStore(spark, out_dir)
    metrics = (
        read_table(spark, data_dir, "job_postings_fact")
        .where(posted_within(90, as_of))
        .where("salary_year_avg BETWEEN 30000 AND 500000")
        .groupBy("job_title_short")
        .agg(
            count("*").alias("posting_count"),
            mean_salary(0).alias("avg_salary_year"),
            remote_percentage().alias("pct_remote"),
        )
        .withColumn("metric_date", lit(as_of))
    )
    for _ in range(attempts - 1):
        publish_daily(store, "job_market_daily", metrics, as_of)
    return publish_daily(store, "job_market_daily", metrics, as_of)


def remote_high_pay_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write reports on high-paying remote postings by title and by location from a single scan."""
    store = TableStore(spark, out_dir)
    remote_high_pay = (
        read_table(spark, data_dir, "job_postings_fact")
        .where("job_work_from_home AND salary_year_avg > 120000")
        .select("job_title_short", "job_location", SALARY_COLUMN)
    )
    with cached(remote_high_pay) as postings:
        by_title = store.table("remote_high_pay_by_title").overwrite(
            postings.groupBy("job_title_short").agg(count("*").alias("posting_count"))
        )
        by_location = store.table("remote_high_pay_by_location").overwrite(
            postings.groupBy("job_location").agg(avg(SALARY_COLUMN).alias("avg_salary"))
        )
    reports = {
        "by_title": by_title.withColumnRenamed("job_title_short", "group_value"),
        "by_location": by_location.withColumnRenamed("job_location", "group_value"),
    }
    return union_with_label("report", reports)
