"""Bucketing, clustering, compaction and downcasting: faster reads with the same rows."""

import math
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from martkit.functions.columns import all_of
from martkit.functions.dates import month_start
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.profiling import downcast_integers, profile_columns
from martkit.sources import files, layout
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table, table_path

MANY_SKILLS_THRESHOLD = 5

CLUSTER_COLUMNS = ("job_location", "job_posted_date", SALARY_COLUMN)
# With fewer files, Z-ordering could not separate the upper and lower halves of all three columns.
MIN_CLUSTERED_FILES = 16

_TYPICAL_FILTERS = {
    "location": {"job_location": ("Remote", "Remote")},
    "date": {"job_posted_date": (date(2024, 3, 1), date(2024, 3, 31))},
    "salary": {SALARY_COLUMN: (100_000, 200_000)},
}
# Inclusive range filters per column, used to measure data skipping on the clustered table.
PROBE_FILTERS = {
    "all": {},
    **_TYPICAL_FILTERS,
    "combined": {
        column: bounds
        for ranges in _TYPICAL_FILTERS.values()
        for column, bounds in ranges.items()
    },
}


def bucketed_sorted_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, buckets: int = 10
) -> DataFrame:
    """Bucket postings and the skills bridge table by ``job_id``, then find jobs with many skills.

    Each run creates new catalog tables and points the ``<table>_bucketed`` views at them.
    """
    store = TableStore(spark, out_dir)
    run_id = uuid.uuid4().hex

    def create_bucketed_table(source_table: str, *sort_by: str) -> DataFrame:
        table_name = f"{source_table}_bucketed_{run_id}"
        table = layout.BucketedTable(
            table_name, store.path(table_name), "job_id", buckets
        )
        table.create(read_table(spark, data_dir, source_table), sort_by)
        spark.table(table_name).createOrReplaceTempView(f"{source_table}_bucketed")
        return table.read(spark)

    postings = create_bucketed_table(
        "job_postings_fact", "job_posted_date", "job_location"
    )
    jobs_with_many_skills = (
        create_bucketed_table("skills_job_dim")
        .groupBy("job_id")
        .agg(count_distinct("skill_id").alias("skill_count"))
        .where(col("skill_count") >= MANY_SKILLS_THRESHOLD)
    )
    # Both sides are bucketed on the join key, so a sort-merge join is cheaper than a broadcast.
    return postings.join(jobs_with_many_skills.hint("merge"), "job_id").select(
        "job_id", "job_title_short", "job_posted_date", "job_location", "skill_count"
    )


def measure_data_skipping(postings: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Count the matching rows and the files to scan for each filter in ``PROBE_FILTERS``."""
    row_metrics, file_metrics = [], []
    for name, ranges in PROBE_FILTERS.items():
        probe_label = lit(name).alias("probe")
        predicate = all_of(
            col(column).between(*bounds) for column, bounds in ranges.items()
        )
        salary_sum = F.sum(when(predicate, col(SALARY_COLUMN))).alias("salary_sum")
        row_metrics.append(
            struct(probe_label, count_if(predicate).alias("row_count"), salary_sum)
        )
        files_needed = count_if(layout.file_overlaps_ranges(ranges)).alias(
            "files_needed"
        )
        file_metrics.append(
            struct(probe_label, files_needed, count("*").alias("files_total"))
        )
    row_summary = postings.select(inline(array(*row_metrics)))
    return row_summary.join(file_stats.select(inline(array(*file_metrics))), "probe")


def multi_axis_clustering(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Z-order postings by location, date and salary, and report the resulting data skipping."""
    store = TableStore(spark, out_dir)
    size_bytes = files.size_in_bytes(spark, table_path(data_dir, "job_postings_fact"))
    file_count = max(
        MIN_CLUSTERED_FILES, math.ceil(size_bytes / layout.TARGET_FILE_BYTES)
    )
    postings = read_table(spark, data_dir, "job_postings_fact")
    clustered_postings = store.table("clustered_postings").overwrite(
        layout.repartition_by_z_order(postings, CLUSTER_COLUMNS, "job_id", file_count)
    )
    file_stats = store.table("clustered_postings_files").overwrite(
        layout.file_statistics(clustered_postings, CLUSTER_COLUMNS)
    )
    return measure_data_skipping(clustered_postings, file_stats)


def repartition_by_load_date(
    feed: DataFrame, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Repartition the feed into separate files per load date, simulating daily loads."""
    dated_feed = feed.withColumn("load_date", to_date("load_timestamp"))
    daily_counts = dated_feed.groupBy("load_date").count().collect()
    file_counts = {
        load_date: math.ceil(row_count / rows_per_file)
        for load_date, row_count in daily_counts
    }
    return layout.spread_over_files(dated_feed, "load_date", file_counts).drop(
        "load_date"
    )


def small_file_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed as daily files, compact each monthly partition, and report row/file counts."""
    table = TableStore(spark, out_dir).table("landed_feed", "load_month")
    feed = repartition_by_load_date(read_table(spark, data_dir, "job_postings_feed"))
    table.overwrite(feed.withColumn("load_month", month_start("load_timestamp")))
    file_counts = create_literal_df(
        spark,
        [(month, *counts) for month, counts in layout.compact(table).items()],
        "load_month date, files_before bigint, files_after bigint",
    )
    return (
        table.read()
        .groupBy("load_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("job_id").alias("job_count"),
            F.sum(SALARY_COLUMN).alias("salary_sum"),
        )
        .join(file_counts, "load_month")
    )


def narrow_feed_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the feed with integers downcast to the smallest type that fits, for in-memory tools.

    Returns the stored type and the min and max values of each column that was a bigint.
    """
    feed = read_table(spark, data_dir, "job_postings_feed")
    downcast_feed = (
        TableStore(spark, out_dir)
        .table("narrow_feed")
        .overwrite(downcast_integers(feed))
    )
    bigint_columns = [name for name, data_type in feed.dtypes if data_type == "bigint"]
    profile = profile_columns(downcast_feed.select(*bigint_columns))
    return profile.select("column_name", "data_type", "min_value", "max_value")
