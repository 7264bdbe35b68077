"""Jobs that load Spark catalog tables for SQL-only consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martkit.functions.dates import timestamp_ntz_literal
from martkit.jobs.common import (
    POSTING_COLUMNS_WITH_ID,
    SALARY_COLUMN,
    get_latest_per_job,
)
from martkit.operators.dedup import keep_last
from martkit.operators.merge import upsert
from martkit.sources.catalog import CatalogTable, StagingTable
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import POSTING_COLUMNS, read_table


def catalog_table_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "all_postings",
) -> DataFrame:
    """Fully refresh the catalog table of all postings and return counts by origin and title.

    The table contains the fact table's postings plus the jobs that appear only in the feed.
    """
    fact = read_table(spark, data_dir, "job_postings_fact")
    latest_records = get_latest_per_job(
        read_table(spark, data_dir, "job_postings_feed")
    )
    new_jobs = latest_records.join(fact, "job_id", "left_anti").selectExpr(
        *POSTING_COLUMNS_WITH_ID, "'feed' AS origin"
    )
    table = CatalogTable(TableStore(spark, out_dir), name)
    table.refresh(
        fact.selectExpr(*POSTING_COLUMNS_WITH_ID, "'fact' AS origin").union(new_jobs)
    )
    by_origin_and_title = table.read().groupBy("origin", "job_title_short")
    return by_origin_and_title.agg(count("*").alias("posting_count"))


def upsert_via_staging(
    fact: CatalogTable, staging: StagingTable, feed: DataFrame
) -> None:
    """Stage a batch of feed rows and upsert the latest record per job. Reruns are idempotent.

    New jobs are inserted. For existing jobs only the salary is updated, even if it is null.
    """
    with staging.holding(
        feed.select("feed_id", *POSTING_COLUMNS_WITH_ID)
    ) as staged_feed:
        latest_records = keep_last(
            staged_feed, ["job_id"], ["feed_id"], POSTING_COLUMNS
        )
        insert_only_columns = [
            column for column in POSTING_COLUMNS if column != SALARY_COLUMN
        ]
        fact.refresh(
            upsert(
                fact.read(), latest_records, ["job_id"], insert_only=insert_only_columns
            )
        )


def staged_catalog_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = "merged_postings",
    second_run_from: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Upsert the feed into a catalog copy of the fact table in two runs, via a staging table.

    Returns the table as read by ``name`` from a new Spark session.
    """
    store = TableStore(spark, out_dir)
    feed = read_table(spark, data_dir, "job_postings_feed")
    fact = CatalogTable(store, name)
    staging = StagingTable(store, f"{name}_staging")
    fact.create_if_missing(
        read_table(spark, data_dir, "job_postings_fact").select(
            *POSTING_COLUMNS_WITH_ID
        )
    )
    is_first_run = col("load_timestamp") < timestamp_ntz_literal(second_run_from)
    for run_filter in (is_first_run, ~is_first_run):
        upsert_via_staging(fact, staging, feed.where(run_filter))
    return fact.read(spark.newSession())
