"""Loads that overwrite daily or monthly partitions, so reruns and backfills are idempotent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martkit.functions.dates import add_months, date_range, month_start
from martkit.jobs.common import (
    ARRIVAL_ORDER,
    POSTING_COLUMNS_WITH_ID,
    get_latest_per_job,
    mean_salary,
    remote_percentage,
)
from martkit.operators.dedup import keep_last
from martkit.operators.joins import salted_join
from martkit.operators.timeseries import fill_gaps
from martkit.plans.skew import find_hot_keys
from martkit.session import get_shuffle_partitions
from martkit.sources import files
from martkit.sources.catalog import PartitionedTable
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import (
    AS_OF_DATE,
    POSTING_COLUMNS,
    POSTING_TYPES,
    SCHEMAS,
    read_table,
    table_path,
)

ENVIRONMENTS = ("prod", "staging")

_UNDATED_POSTING_SCHEMA = """job_id bigint, job_title_short string, salary_year_avg bigint,
    job_work_from_home boolean, job_location string"""


def daily_postings(
    store: TableStore, environment: str, name: str | None = None
) -> PartitionedTable:
    """Return an environment's date-partitioned postings table, queryable in SQL as ``name``."""
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"unknown environment {environment!r}; choose from {ENVIRONMENTS}"
        )
    table_dir = f"{environment}/daily_postings"
    return PartitionedTable(
        store, table_dir, _UNDATED_POSTING_SCHEMA, "job_posted_date", name
    )


def load_days(
    spark: SparkSession,
    source_path: str,
    target: PartitionedTable,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Overwrite the partitions of ``target`` in a date range from the feed at ``source_path``.

    Each daily partition depends only on the rows posted that day, so loading a range in one pass
    gives the same result as loading it day by day. Returns the full table.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    if not files.exists(spark, source_path):
        raise FileNotFoundError(source_path)
    feed = spark.read.schema(SCHEMAS["job_postings_feed"]).parquet(source_path)
    postings = feed.where(col("job_posted_date").between(start_date, end_date))
    keys = ["job_posted_date", "job_id"]
    latest = keep_last(
        postings.select(*POSTING_COLUMNS_WITH_ID, *ARRIVAL_ORDER), keys, ARRIVAL_ORDER
    )
    target.replace_partitions(
        latest.select(*POSTING_COLUMNS_WITH_ID).repartitionByRange(
            get_shuffle_partitions(spark), *keys
        ),
        date_range(start_date, end_date),
    )
    return target.read().select(*POSTING_COLUMNS_WITH_ID)


def summarize_daily_loads(
    postings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return posting metrics for each day in the date range, including days with no postings."""
    daily_metrics = (
        postings.where(col("job_posted_date").between(start_date, end_date))
        .groupBy(col("job_posted_date").alias("posting_date"))
        .agg(
            count("*").alias("total_postings"),
            mean_salary(2).alias("avg_salary"),
            remote_percentage().alias("pct_remote"),
        )
    )
    return fill_gaps(
        daily_metrics, "posting_date", start_date, end_date, {"total_postings": 0}
    )


def daily_catchup_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = date(2024, 1, 1),
    as_of: date = AS_OF_DATE,
    rerun: date = date(2024, 1, 15),
    environment: str = "prod",
    name: str | None = None,
) -> DataFrame:
    """Load all days from ``since`` to ``as_of``, reload ``rerun``, and return daily metrics."""
    source_path = table_path(data_dir, "job_postings_feed")
    target = daily_postings(TableStore(spark, out_dir), environment, name)
    load_days(spark, source_path, target, since, as_of)
    return summarize_daily_loads(
        load_days(spark, source_path, target, rerun, rerun), since, as_of
    )


def postings_with_industry(
    store: TableStore, name: str | None = None
) -> PartitionedTable:
    """Return the month-partitioned postings table that backfills write to."""
    schema = f"job_id bigint, {POSTING_TYPES}, job_industry string"
    return PartitionedTable(
        store, "postings_with_industry", schema, "posted_month", name
    )


def backfill_month(
    target: PartitionedTable, feed: DataFrame, companies: DataFrame, month: date
) -> None:
    """Recompute the partition starting on ``month``, emptying it if the feed has no rows for it."""
    posted_date = col("job_posted_date")
    month_postings = feed.where(
        (posted_date >= month) & (posted_date < add_months(month, 1))
    )
    industries = companies.select(
        "company_id", col("company_industry").alias("job_industry")
    )
    latest = get_latest_per_job(month_postings, [*POSTING_COLUMNS, "company_id"])
    hot_keys = find_hot_keys(month_postings, ["company_id"])
    # Company rows are unique and narrow, so a shuffle hash join is cheaper than a sort-merge join.
    industries = industries.hint("shuffle_hash")
    joined = salted_join(latest, industries, ["company_id"], hot_keys, "job_id", "left")
    recomputed = joined.select(
        *POSTING_COLUMNS_WITH_ID, "job_industry", lit(month).alias(target.partition_by)
    )
    target.replace_partitions(recomputed, [month])


def window_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date = date(2024, 1, 1),
    attempts: int = 2,
    name: str | None = None,
) -> DataFrame:
    """Backfill the employer's industry for one month in a copy of the fact table.

    Only that month's partition is overwritten, and repeated attempts are idempotent.
    """
    target = postings_with_industry(TableStore(spark, out_dir), name)
    fact = read_table(spark, data_dir, "job_postings_fact").select(
        *POSTING_COLUMNS_WITH_ID,
        lit(None).cast("string").alias("job_industry"),
        month_start("job_posted_date").alias("posted_month"),
    )
    target.create_if_missing(
        fact.repartitionByRange(get_shuffle_partitions(spark), "posted_month", "job_id")
    )
    feed = read_table(spark, data_dir, "job_postings_feed")
    companies = read_table(spark, data_dir, "company_dim")
    for _ in range(attempts):
        backfill_month(target, feed, companies, month.replace(day=1))
    return target.read().drop("posted_month")
