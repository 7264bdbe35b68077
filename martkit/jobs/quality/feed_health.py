"""Completeness and latency metrics for the feed's message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from martkit.functions.columns import all_not_null
from martkit.functions.dates import seconds_between
from martkit.operators.ordered import OrderedGroups, lag
from martkit.operators.quantiles import describe_distribution
from martkit.sources.warehouse import read_table

DELAY_PERCENTILES = {
    "p50_seconds": 0.5,
    "p95_seconds": 0.95,
    "p99_seconds": 0.99,
    "max_seconds": 1,
}


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate offsets in each log partition."""
    offsets = read_table(spark, data_dir, "job_postings_feed").select(
        "partition_id", "log_offset"
    )
    groups = OrderedGroups.of(offsets, ["partition_id"], ["log_offset"])
    return (
        groups.scan(offsets, offset_before=lag("log_offset"))
        .withColumn("step", col("log_offset") - col("offset_before"))
        .groupBy("partition_id")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            count_if(col("step") > 1).alias("gaps"),
            F.sum(greatest(col("step") - 1, lit(0))).alias("missing_offsets"),
            count_if(col("step") == 0).alias("repeated_offsets"),
        )
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message arrival delays per job board to help choose a watermark."""
    delays = (
        read_table(spark, data_dir, "job_postings_feed")
        .where(all_not_null("event_time"))
        .withColumn("delay", seconds_between("event_time", "load_timestamp"))
    )
    return describe_distribution(
        delays, ["job_source"], "delay", {}, DELAY_PERCENTILES
    ).selectExpr(
        "job_source",
        "row_count AS message_count",
        "mean AS avg_seconds",
        *DELAY_PERCENTILES
    )
