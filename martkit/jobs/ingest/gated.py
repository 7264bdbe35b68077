"""Ingestion jobs gated by data quality or freshness checks on their input."""

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from martkit.functions.columns import all_not_null
from martkit.functions.dates import start_of_day, timestamp_ntz_literal
from martkit.jobs.common import (
    ARRIVAL_ORDER,
    POSTING_COLUMNS_WITH_ID,
    get_latest_per_job,
    posted_within,
    with_geocoding,
)
from martkit.operators.checks import ConditionCheck, not_null, violations
from martkit.operators.dedup import keep_last
from martkit.operators.joins import union_with_label
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import AS_OF_DATE, POSTING_COLUMNS, read_table

logger = logging.getLogger(__name__)

# Maps each stale status to its (upstream table, load timestamp column, maximum age).
UPSTREAM_DEPENDENCIES = {
    "stale_location_geocoding": (
        "location_geocoding",
        "loaded_at",
        timedelta(hours=25),
    ),
    "stale_job_feeds": ("job_postings_feed", "load_timestamp", timedelta(hours=30)),
    "stale_salary_lookup": ("currency_rates", "loaded_at", timedelta(days=8)),
}
READY_STATUS = "ready"

RULE_SCHEMA = (
    "column_name string, rule_type string, value string, severity string, team string"
)
# Seed data for the rule table. Teams change rules by editing that table, not this code.
DEFAULT_RULES = (
    ("salary_year_avg", "min_value", "0", "error", "finance"),
    ("job_posted_date", "recency_days", "90", "error", "finance"),
    ("job_title_short", "not_null", "true", "error", "recruiting"),
    ("job_location", "not_null", "true", "error", "recruiting"),
)
MAX_RULES = 1000


def regional_fan_in(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Write the valid feed rows partitioned by region, then deduplicate them to one row per job.

    All regions are written in one pass and published atomically, so the merge sees all or none.
    """
    store = TableStore(spark, out_dir)
    feed = read_table(spark, data_dir, "job_postings_feed").select(
        *POSTING_COLUMNS_WITH_ID, *ARRIVAL_ORDER
    )
    valid_df = feed.where(posted_within(90, as_of)).where("salary_year_avg > 0")
    geocoded_df = with_geocoding(
        valid_df, read_table(spark, data_dir, "location_geocoding"), "region_name"
    )
    order_by = ["job_posted_date", *ARRIVAL_ORDER]
    latest_per_region = keep_last(
        geocoded_df.where(all_not_null("region_name")),
        ["region_name", "job_id"],
        order_by,
    )
    # Partition paths cannot distinguish '' from null, so partition on a copy of the region column.
    regional_df = store.table("regional_postings", "region").overwrite(
        latest_per_region.withColumn("region", col("region_name"))
    )
    merged_df = keep_last(
        regional_df, ["job_id"], order_by, [*POSTING_COLUMNS, "region_name"]
    )
    return store.table("merged_regional_postings").overwrite(merged_df)


def get_last_load_times(
    spark: SparkSession, data_dir: str
) -> dict[str, datetime | None]:
    """Return the last load time of each of the ``UPSTREAM_DEPENDENCIES``; None if it is empty."""
    last_load_dfs = {
        status: read_table(spark, data_dir, table).agg(F.max(column).alias("loaded_at"))
        for status, (table, column, _) in UPSTREAM_DEPENDENCIES.items()
    }
    return dict(union_with_label("status", last_load_dfs).collect())


def dependency_status(loaded_at: Mapping[str, datetime | None], now: datetime) -> str:
    """Return the status of the first stale dependency, or 'ready' if all are fresh."""
    for status, (_, _, max_age) in UPSTREAM_DEPENDENCIES.items():
        if loaded_at[status] is None or now - loaded_at[status] > max_age:
            return status
    return READY_STATUS


def freshness_gated_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Stage the feed's latest day with standardised locations, if every upstream table is fresh.

    Otherwise nothing is written, and a single row reports which table is stale.
    """
    loaded_at = get_last_load_times(spark, data_dir)
    status = dependency_status(loaded_at, start_of_day(as_of + timedelta(days=1)))
    logger.log(
        logging.INFO if status == READY_STATUS else logging.WARNING,
        "dependencies: %s",
        status,
    )
    feed = read_table(spark, data_dir, "job_postings_feed")
    status_column = lit(status).alias("dependency_status")
    if status != READY_STATUS:
        null_row_df = create_literal_df(
            spark,
            [[None] * len(POSTING_COLUMNS_WITH_ID)],
            feed.select(*POSTING_COLUMNS_WITH_ID).schema,
        )
        return null_row_df.select("*", status_column)
    batch_start = start_of_day(loaded_at["stale_job_feeds"].date())
    batch_df = get_latest_per_job(
        feed.where(col("load_timestamp") >= timestamp_ntz_literal(batch_start))
    )
    geocoding = read_table(spark, data_dir, "location_geocoding")
    staged_df = (
        with_geocoding(batch_df, geocoding, "location_standardized")
        .withColumn("job_location", coalesce("location_standardized", "job_location"))
        .select(*POSTING_COLUMNS_WITH_ID, status_column)
    )
    return TableStore(spark, out_dir).table("latest_batch").overwrite(staged_df)


def _get_rule_builders(as_of: date) -> dict[str, Callable[[str, str], ConditionCheck]]:
    """Map each rule type to a function that builds a check from a rule's column and value."""
    return {
        "min_value": lambda column, value: ConditionCheck(col(column) >= int(value)),
        "recency_days": lambda column, days: ConditionCheck(
            col(column) >= as_of - timedelta(int(days))
        ),
        "not_null": lambda column, enabled: (
            not_null(column) if enabled == "true" else ConditionCheck(lit(True))
        ),
    }


def validation_log(feed: DataFrame, rules_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row per feed row and violated rule. All rules are evaluated in a single scan."""
    rules = rules_df.take(MAX_RULES + 1)
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"the rule table must hold from 1 to {MAX_RULES} rules")
    rule_builders = _get_rule_builders(as_of)
    unknown_types = {rule.rule_type for rule in rules} - set(rule_builders)
    if unknown_types:
        raise ValueError(f"unknown rule types: {sorted(unknown_types)}")
    log_fields = ("column_name", "rule_type", "team", "severity")
    checks = [
        (
            struct(*(lit(rule[field]).alias(field) for field in log_fields)),
            rule_builders[rule.rule_type](rule.column_name, rule.value),
        )
        for rule in rules
    ]
    return violations(feed, checks, "rule").select("feed_id", "job_id", "rule.*")


def rule_driven_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Validate the feed against the rule table and load it only if no error-severity rule fails.

    Returns the log of violations, each with the team that owns the rule.
    """
    store = TableStore(spark, out_dir)
    feed = read_table(spark, data_dir, "job_postings_feed")
    rules_df = store.table("validation_rules").create_if_missing(
        create_literal_df(spark, DEFAULT_RULES, RULE_SCHEMA)
    )
    violations_df = store.table("validation_log").overwrite(
        validation_log(feed, rules_df, as_of)
    )
    error_count = violations_df.where("severity = 'error'").count()
    if error_count:
        logger.warning("load halted by %d rule violations", error_count)
    else:
        store.table("validated_feed").overwrite(feed)
    return violations_df.drop("severity")
