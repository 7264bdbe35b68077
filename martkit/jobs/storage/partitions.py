"""Jobs that partition postings by date, data residency, age or environment."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from martkit.functions.columns import first_matching_label
from martkit.functions.dates import add_months
from martkit.jobs.common import (
    POSTING_COLUMNS_WITH_ID,
    SALARY_COLUMN,
    posted_within,
    with_geocoding,
)
from martkit.operators.checks import ConditionCheck, enforce_checks
from martkit.operators.joins import union_with_label
from martkit.operators.merge import append_missing, delete_where
from martkit.operators.ranking import lowest_ids
from martkit.session import run_concurrently
from martkit.sources.layout import RangePartitions
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import AS_OF_DATE, read_table

RESTRICTED_STORES = ("EU", "US")
DEFAULT_STORE = "OTHER"


def build_quarterly_partitions(start_date: date, end_date: date) -> RangePartitions:
    """Return one partition per quarter in ``[start_date, end_date)``, named like '2023_q1'."""
    ranges, quarter_start = {}, start_date
    while quarter_start < end_date:
        ranges[f"{quarter_start.year}_q{(quarter_start.month + 2) // 3}"] = (
            quarter_start,
            add_months(quarter_start, 3),
        )
        quarter_start = add_months(quarter_start, 3)
    return RangePartitions("job_posted_date", ranges)


QUARTERLY_PARTITIONS = build_quarterly_partitions(date(2022, 1, 1), date(2024, 4, 1))


def partitioned_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition postings by quarter and return summary statistics for each partition.

    Postings that match no partition are written to a separate table. Use
    ``QUARTERLY_PARTITIONS.read`` to read a date range with partition pruning.
    """
    store = TableStore(spark, out_dir)
    partition_name = coalesce(QUARTERLY_PARTITIONS.name(), lit("rejected"))
    postings = read_table(spark, data_dir, "job_postings_fact").withColumn(
        "partition_name", partition_name
    )
    partitioned_postings, rejected_postings = run_concurrently(
        spark,
        lambda: store.table("postings_by_quarter", "partition_name").overwrite(
            postings.where("partition_name != 'rejected'")
        ),
        lambda: store.table("unroutable_postings").overwrite(
            postings.where("partition_name = 'rejected'")
        ),
    )
    return (
        partitioned_postings.unionByName(rejected_postings)
        .groupBy("partition_name")
        .agg(
            count("*").alias("row_count"),
            F.min("job_posted_date").alias("min_date"),
            F.max("job_posted_date").alias("max_date"),
            F.min(SALARY_COLUMN).alias("min_salary"),
            F.max(SALARY_COLUMN).alias("max_salary"),
        )
    )


def with_residency_store(postings: DataFrame, geocoding: DataFrame) -> DataFrame:
    """Add a ``home`` column naming the data residency store required by the posting's location."""
    residency = col("region_residency")
    target_store = when(residency.isin(*RESTRICTED_STORES), residency).otherwise(
        DEFAULT_STORE
    )
    geocoded_postings = with_geocoding(postings, geocoding, "region_residency")
    return geocoded_postings.select(*postings.columns, target_store.alias("home"))


def residency_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write EU, US and other postings to separate stores, and aggregate each store independently.

    Uses write-audit-publish: a store is published only after its staged files are checked for
    rows that belong in another store.
    """
    root_store = TableStore(spark, out_dir)
    geocoding = read_table(spark, data_dir, "location_geocoding")
    postings = with_residency_store(
        read_table(spark, data_dir, "job_postings_fact"), geocoding
    )
    postings = postings.selectExpr(
        "*", "if(job_work_from_home, 'remote', 'onsite') AS work_type"
    )

    def publish_and_report(store_name: str) -> DataFrame:
        table = root_store.table(
            f"residency_{store_name.lower()}/postings", "work_type"
        )
        belongs_to_store = col("home") == store_name
        staged_version = table.stage(postings.where(belongs_to_store).drop("home"))
        staged_postings = table.read(staged_version)
        enforce_checks(
            with_residency_store(staged_postings, geocoding),
            {f"only_{store_name}_rows": ConditionCheck(belongs_to_store)},
        )
        table.publish(staged_version)
        return staged_postings.groupBy("work_type", "job_title_short").agg(
            count("*").alias("posting_count"), avg(SALARY_COLUMN).alias("avg_salary")
        )

    store_names = [*RESTRICTED_STORES, DEFAULT_STORE]
    reports = run_concurrently(
        spark, *(partial(publish_and_report, store_name) for store_name in store_names)
    )
    return union_with_label("store", dict(zip(store_names, reports, strict=True)))


def get_storage_tier_conditions(as_of: date) -> dict[str, Column]:
    """Return the condition for each non-hot tier, coldest first. Undated postings match none."""
    posted_date = col("job_posted_date")
    return {
        "expired": posted_date < add_months(as_of, -7 * 12),
        "archive": posted_date < add_months(as_of, -2 * 12),
        "cool": posted_date < as_of - timedelta(days=90),
    }


def retention_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Partition postings by storage tier, writing those past retention to a separate table."""
    store = TableStore(spark, out_dir)
    live_table = store.table("postings_by_tier", "tier")
    expired_table = store.table("expired_postings")
    if live_table.notes().get("as_of") != as_of.isoformat():
        postings = read_table(spark, data_dir, "job_postings_fact")
        tier_conditions = get_storage_tier_conditions(as_of)
        tiered_postings = postings.withColumn(
            "tier", first_matching_label(tier_conditions, "hot")
        )
        expired_table.overwrite(tiered_postings.where(tier_conditions["expired"]))
        live_table.overwrite(
            delete_where(tiered_postings, tier_conditions["expired"]),
            as_of=as_of.isoformat(),
        )
    return (
        live_table.read()
        .unionByName(expired_table.read())
        .select("job_id", "job_posted_date", "tier")
    )


def archive_old_postings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Move postings dated before ``cutoff`` from a copy of the fact table to an archive.

    Rows are archived before they are deleted, so a failure between the two steps loses no data.
    Returns the row count and salary statistics of both tables.
    """
    store = TableStore(spark, out_dir)
    live_table = store.table("live_postings")
    archive_table = store.table("archived_postings")
    postings = live_table.read_or(read_table(spark, data_dir, "job_postings_fact"))
    is_before_cutoff = col("job_posted_date") < cutoff
    append_missing(archive_table, postings.where(is_before_cutoff), ["job_id"])
    remaining_postings = live_table.overwrite(delete_where(postings, is_before_cutoff))
    return (
        union_with_label(
            "table_name", {"live": remaining_postings, "archive": archive_table.read()}
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("posting_count"),
            avg(SALARY_COLUMN).alias("avg_salary"),
            F.min(SALARY_COLUMN).alias("min_salary"),
            F.max(SALARY_COLUMN).alias("max_salary"),
        )
    )


def environment_subsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    dev_rows: int = 100_000,
) -> DataFrame:
    """Copy the last 90 days to staging, and up to ``dev_rows`` rows of the last 30 days to dev."""
    store = TableStore(spark, out_dir)
    postings = read_table(spark, data_dir, "job_postings_fact")
    subsets = {
        "staging": postings.where(posted_within(90, as_of)),
        "dev": lowest_ids(postings.where(posted_within(30, as_of)), "job_id", dev_rows),
    }
    copies = {
        environment: store.table(f"{environment}/job_postings_fact").overwrite(subset)
        for environment, subset in subsets.items()
    }
    return union_with_label("environment", copies).select(
        "environment", *POSTING_COLUMNS_WITH_ID
    )
