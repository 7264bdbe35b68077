"""Warehouse metadata: dataset versions, column profiles, costs and lineage."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from martkit.functions.dates import start_of_day, timestamp_ntz_literal, month_start
from martkit.functions.numbers import rounded_ratio
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID
from martkit.operators.graph import shortest_distances
from martkit.operators.joins import union_with_label
from martkit.operators.profiling import content_hash, profile_columns
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import AS_OF_DATE, read_table

VERSIONED_TABLES = ("job_postings_fact", "job_postings_feed")

COLUMN_DESCRIPTIONS = {
    "job_id": "Identifies the posting.",
    "company_id": "The employer, in company_dim.",
    "job_title_short": "The role, as a standard name.",
    "salary_year_avg": "Yearly pay in salary_currency; null if undisclosed.",
    "job_work_from_home": "Whether the job is remote; null if unspecified.",
    "job_posted_date": "The day on which the posting appeared.",
    "job_location": "The place of work, as the job board spelled it.",
    "salary_currency": "Three-letter currency code, as received.",
    "job_source": "The job board that sent the posting.",
    "job_title": "The title as the employer wrote it.",
}

HEAVY_SCAN_BYTES = 10 * 1024**3


def dataset_version_record(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each postings table's schema, row count and content hash to the versions table."""
    versions_table = TableStore(spark, out_dir).table("dataset_versions")
    last_version = versions_table.notes().get("version_number", 0)
    tables = {name: read_table(spark, data_dir, name) for name in VERSIONED_TABLES}
    version_records = {
        name: df.agg(
            lit(last_version + 1).alias("version_number"),
            content_hash(POSTING_COLUMNS_WITH_ID).alias("version_hash"),
            lit(df.schema.simpleString()).alias("schema"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    }
    new_rows = union_with_label("dataset_name", version_records)
    appended = versions_table.append(new_rows, version_number=last_version + 1)
    return appended.select("dataset_name", "row_count", "version_hash")


def column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the fact table's documented columns for the data catalogue."""
    postings = read_table(spark, data_dir, "job_postings_fact").select(
        *COLUMN_DESCRIPTIONS
    )
    descriptions = create_literal_df(
        spark, COLUMN_DESCRIPTIONS.items(), "column_name string, description string"
    )
    profiles = profile_columns(postings).join(descriptions, "column_name")
    return (
        TableStore(spark, out_dir)
        .table("column_catalogue")
        .overwrite(profiles)
        .drop("description")
    )


def cost_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Aggregate successful step costs by workflow and month, and write the day's heavy scans."""
    ledger = read_table(spark, data_dir, "cost_ledger")
    is_heavy_scan = col("bytes_scanned") > HEAVY_SCAN_BYTES
    started_at = col("started_at")
    day_start = start_of_day(as_of)
    day_end = start_of_day(as_of + timedelta(days=1))
    heavy_steps = ledger.where(
        is_heavy_scan
        & (started_at >= timestamp_ntz_literal(day_start))
        & (started_at < timestamp_ntz_literal(day_end))
    )
    TableStore(spark, out_dir).table("heavy_steps").overwrite(
        heavy_steps.orderBy(desc("bytes_scanned"), "ledger_id")
    )
    total_cost = F.sum("estimated_cost_usd")
    total_rows = F.sum("rows_processed")
    return (
        ledger.where("run_status = 'success'")
        .groupBy("workflow", month_start(started_at).alias("month_start"))
        .agg(
            count("*").alias("step_count"),
            count_distinct("run_id").alias("run_count"),
            total_cost.alias("total_cost"),
            total_rows.alias("total_rows"),
            rounded_ratio(total_cost, total_rows, 6)
            .cast("decimal(26,6)")
            .alias("cost_per_row"),
            count_if(is_heavy_scan).alias("heavy_steps"),
        )
    )


def lineage_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    asset: str = "job_postings_fact.salary_year_avg"
) -> DataFrame:
    """Trace the upstream and downstream lineage of ``asset`` from the steps in the cost ledger."""
    ledger = read_table(spark, data_dir, "cost_ledger")
    bidirectional_edges_expr = """stack(2,
        'downstream', source_asset, target_asset,
        'upstream', target_asset, source_asset) AS (direction, source, target)"""
    edges = ledger.withColumn("source_asset", explode("source_assets")).selectExpr(
        bidirectional_edges_expr
    )
    start_nodes = create_literal_df(
        spark,
        [("downstream", asset), ("upstream", asset)],
        "direction string, node string",
    )
    writer_counts = ledger.groupBy(col("target_asset").alias("node")).agg(
        count_distinct("workflow").alias("writers")
    )
    return (
        shortest_distances(edges, start_nodes)
        .where("distance > 0")
        .join(writer_counts, "node", "left")
        .selectExpr(
            "direction",
            "node AS asset",
            "distance",
            "zeroifnull(writers) AS writer_workflows",
        )
    )
