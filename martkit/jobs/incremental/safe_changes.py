"""Changes to a live table that are validated before they are published to readers."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod

from martkit.errors import DataQualityError
from martkit.functions.columns import first_matching_label
from martkit.functions.dates import start_of_day, timestamp_ntz_literal
from martkit.functions.numbers import Banding, rounded_ratio
from martkit.jobs.common import (
    POSTING_COLUMNS_WITH_ID,
    SALARY_COLUMN,
    mean_salary,
    posted_within,
)
from martkit.operators.checks import not_null, validate_and_publish
from martkit.operators.dedup import keep_first
from martkit.operators.joins import union_with_label, union_all
from martkit.operators.merge import delete_where, find_missing_rows, update_where
from martkit.plans.lineage import materialise
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import AS_OF_DATE, read_table

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Maximum increase in zero-salary rows per batch, as a fraction of the table's row count.
MAX_NEW_ZERO_SHARE = Decimal("0.02")

SALARY_RANGES = Banding([60_000, 120_001], ["LOW", "MID", "HIGH"], null_label="UNKNOWN")
SALARY_UPLIFT = Decimal("1.05")


def _collect_audit_counts(df: DataFrame) -> Row:
    zero_salary_count = count_if(col(SALARY_COLUMN) == 0)
    return df.agg(count("*").alias("rows"), zero_salary_count.alias("zeros")).first()


def apply_batches(
    table: Table, initial_df: DataFrame, batches: Mapping[str, Transform]
) -> DataFrame:
    """Apply the named batches in order, rolling back any that add too many zero salaries.

    A savepoint is just the DataFrame before a batch, and a check reads only the columns that it
    needs. The table is written once, at the end, with every batch's outcome in its metadata.
    """
    savepoint = table.read_or(initial_df)
    counts_before = _collect_audit_counts(savepoint)
    outcomes = {}
    for name, transform in batches.items():
        candidate_df = transform(savepoint)
        counts_after = _collect_audit_counts(candidate_df)
        if (
            counts_after.zeros - counts_before.zeros
            > MAX_NEW_ZERO_SHARE * counts_before.rows
        ):
            outcomes[name] = "undone"
        else:
            outcomes[name] = "kept"
            savepoint = candidate_df
            counts_before = counts_after
        logger.info("batch %r: %s", name, outcomes[name])
    return table.overwrite(savepoint, batches=outcomes)


def validated_change_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply four maintenance batches to a copy of the fact table, committing the valid ones."""
    feed = read_table(spark, data_dir, "job_postings_feed")

    def insert_new_jobs(df: DataFrame) -> DataFrame:
        deduplicated_df = keep_first(
            feed, ["job_id"], ["feed_id"], ["job_title_short", SALARY_COLUMN]
        )
        # Materialise the new rows so that validating later batches does not recompute the join.
        return union_all(
            [df, materialise(find_missing_rows(deduplicated_df, df, ["job_id"]))]
        )

    is_data_engineer = col("job_title_short") == "Data Engineer"
    has_negative_salary = col(SALARY_COLUMN) < 0
    is_old_posting = col("job_posted_date") < date(2024, 1, 1)
    batches: dict[str, Transform] = {
        "insert new jobs": insert_new_jobs,
        "reset engineer salaries": lambda df: update_where(
            df, is_data_engineer, {SALARY_COLUMN: lit(0)}
        ),
        "blank negative salaries": lambda df: update_where(
            df, has_negative_salary, {SALARY_COLUMN: lit(None)}
        ),
        "delete old postings": lambda df: delete_where(df, is_old_posting),
    }
    fact = read_table(spark, data_dir, "job_postings_fact").select(
        *POSTING_COLUMNS_WITH_ID
    )
    return apply_batches(
        TableStore(spark, out_dir).table("maintained_postings"), fact, batches
    )


def with_derived_columns(postings: DataFrame) -> DataFrame:
    """Add the salary range and work location columns introduced by the schema migration."""
    is_remote = col("job_work_from_home")
    return postings.withColumns(
        {
            "salary_range_category": SALARY_RANGES.of(SALARY_COLUMN),
            "job_work_location": first_matching_label(
                {"remote": is_remote, "on_site": ~is_remote}
            ),
        }
    )


def backfill_derived_columns(table: Table) -> DataFrame:
    """Backfill the derived columns in older rows; publish only if no salary category is null."""
    df = table.read()
    needs_backfill = isnull("salary_range_category")
    backfilled_df = df.where(~needs_backfill).unionByName(
        with_derived_columns(df.where(needs_backfill))
    )
    return validate_and_publish(
        table, backfilled_df, {"category_filled": not_null("salary_range_category")}
    )


def schema_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    writers_upgraded: date = date(2024, 3, 1),
) -> DataFrame:
    """Add two derived columns to a live table in backward-compatible steps.

    Rows loaded before ``writers_upgraded`` are stored in the old schema and later ones in the new.
    Both are read with a merged schema until the backfill completes.
    """
    table = TableStore(spark, out_dir).table("migrated_postings")
    fact = read_table(spark, data_dir, "job_postings_fact")
    old_columns = ["job_id", SALARY_COLUMN, "job_work_from_home"]
    before_upgrade = col("load_timestamp") < timestamp_ntz_literal(
        start_of_day(writers_upgraded)
    )
    table.overwrite(fact.where(before_upgrade).select(*old_columns))
    staged_manifest = table.stage(
        with_derived_columns(fact.where(~before_upgrade).select(*old_columns))
    )
    combined_manifest = replace(
        staged_manifest, folders=[*table.manifest().folders, *staged_manifest.folders]
    )
    merged_schema_df = spark.read.parquet(
        *table.paths(combined_manifest), mergeSchema=True
    )
    table.publish(
        replace(combined_manifest, schema_json=merged_schema_df.schema.jsonValue())
    )
    return backfill_derived_columns(table)


def compare_salaries(df: DataFrame) -> DataFrame:
    """Summarise how ``new_salary`` differs from the existing salary column."""
    new_mean = rounded_ratio(F.sum("new_salary"), count("new_salary"), 2)
    return df.agg(
        count("new_salary").alias("total_records"),
        count_if(isnull(SALARY_COLUMN) != isnull("new_salary")).alias(
            "unexpected_changes"
        ),
        mean_salary(2).alias("old_avg"),
        new_mean.cast("double").alias("new_avg"),
        F.max(col("new_salary") - col(SALARY_COLUMN)).cast("double").alias("max_diff"),
    )


def run_canary_rollout(
    store: TableStore, postings: DataFrame, new_salary: Column, is_canary: Column
) -> DataFrame:
    """Test ``new_salary`` on the canary rows; promote it unless a salary changes to or from null."""
    comparison_df = postings.withColumn("new_salary", new_salary)
    canary_stats = compare_salaries(
        store.table("salary_canary").overwrite(comparison_df.where(is_canary))
    )
    unexpected_count = canary_stats.first().unexpected_changes
    if unexpected_count:
        raise DataQualityError(
            f"the canary shows {unexpected_count} unexpected changes"
        )
    store.table("uplifted_postings").overwrite(
        postings.withColumn(SALARY_COLUMN, new_salary)
    )
    return union_with_label(
        "stage", {"canary": canary_stats, "full": compare_salaries(comparison_df)}
    )


def canary_rollout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    canary_percent: int = 10,
) -> DataFrame:
    """Roll out a 5% salary uplift: first to a sample of last week's postings, then to all."""
    postings = read_table(spark, data_dir, "job_postings_fact").select(
        *POSTING_COLUMNS_WITH_ID
    )
    is_canary = posted_within(7, as_of) & (pmod("job_id", lit(100)) < canary_percent)
    return run_canary_rollout(
        TableStore(spark, out_dir),
        postings,
        col(SALARY_COLUMN) * lit(SALARY_UPLIFT),
        is_canary,
    )
