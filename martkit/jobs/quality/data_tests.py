"""Data quality checks for warehouse tables and the data contract for the feed."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from martkit.functions.dates import start_of_day, timestamp_ntz_literal
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.checks import (
    Check,
    ForeignKeyCheck,
    ConditionCheck,
    UniqueCheck,
    accepted_values,
    in_range,
    not_null,
    run_checks,
)
from martkit.operators.joins import union_all
from martkit.sources.schemas import (
    as_schema,
    create_literal_df,
    find_mismatched_columns,
)
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import (
    AS_OF_DATE,
    MAX_PLAUSIBLE_SALARY,
    MIN_PLAUSIBLE_SALARY,
    read_table,
    table_path,
)

logger = logging.getLogger(__name__)

CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD", "CHF")


def get_table_checks(
    spark: SparkSession, data_dir: str, as_of: date
) -> dict[str, dict[str, Check]]:
    """Return the data quality checks, keyed by table and then by check name."""

    def foreign_key_check(table: str, column: str) -> ForeignKeyCheck:
        return ForeignKeyCheck(column, read_table(spark, data_dir, table))

    return {
        "job_postings_fact": {
            "job_id_unique": UniqueCheck(["job_id"]),
            "title_not_null": not_null("job_title_short"),
            "remote_not_null": not_null("job_work_from_home"),
            "salary_positive": ConditionCheck(col(SALARY_COLUMN) > 0),
            "salary_range": in_range(
                SALARY_COLUMN, MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY
            ),
            "date_not_future": ConditionCheck(col("job_posted_date") <= as_of),
            "currency_accepted": accepted_values("salary_currency", CURRENCIES),
            "company_exists": foreign_key_check("company_dim", "company_id"),
        },
        "skills_job_dim": {
            "bridge_grain": UniqueCheck(["job_id", "skill_id"]),
            "bridge_job_exists": foreign_key_check("job_postings_fact", "job_id"),
            "bridge_skill_exists": foreign_key_check("skills_dim", "skill_id"),
        },
    }


def failing_rows(
    spark: SparkSession, data_dir: str, check_name: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return the rows that fail the named check from ``data_test_suite``."""
    for table, checks in get_table_checks(spark, data_dir, as_of).items():
        if check_name in checks:
            return checks[check_name].failing_rows(read_table(spark, data_dir, table))
    raise KeyError(check_name)


def data_test_suite(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Run all data quality and key constraint checks, and count the failing rows for each."""
    checks_by_table = get_table_checks(spark, data_dir, as_of)
    return union_all(
        [
            run_checks(read_table(spark, data_dir, table), checks)
            for table, checks in checks_by_table.items()
        ]
    )


@dataclass(frozen=True)
class DataContract:
    """The schema, uniqueness, range and freshness guarantees a producer makes for a table."""

    schema: str
    key: str
    ranges: Mapping[str, tuple[int, int]]
    loaded_at: str
    max_age: timedelta

    def check(self, df: DataFrame, now: datetime) -> DataFrame:
        """Return ``column_name``, ``rule``, ``violations`` and ``passed`` for each rule."""
        schema = as_schema(self.schema)
        mismatched_columns = find_mismatched_columns(df.schema, schema)
        type_results = create_literal_df(
            df.sparkSession,
            [(name, "type", int(name in mismatched_columns)) for name in schema.names],
            "column_name string, rule string, violations bigint",
        )
        # Add missing columns as nulls so they are reported as violations instead of raising.
        missing_columns = {*schema.names, self.loaded_at} - set(df.columns)
        df = df.withColumns({name: lit(None) for name in missing_columns})
        checks = {
            **{
                f"{c.name}:not_null": not_null(c.name) for c in schema if not c.nullable
            },
            **{
                f"{name}:range": in_range(name, *bounds)
                for name, bounds in self.ranges.items()
            },
            f"{self.key}:unique": UniqueCheck([self.key]),
        }
        value_results = run_checks(df, checks).selectExpr(
            "split_part(check_name, ':', 1) AS column_name",
            "split_part(check_name, ':', 2) AS rule",
            "failing_rows AS violations",
        )
        recent_count = count_if(
            col(self.loaded_at) >= timestamp_ntz_literal(now - self.max_age)
        )
        freshness_result = df.agg(
            lit(self.loaded_at).alias("column_name"),
            lit("freshness").alias("rule"),
            (recent_count == 0).cast("bigint").alias("violations"),
        )
        return union_all([type_results, value_results, freshness_result]).withColumn(
            "passed", col("violations") == 0
        )


FEED_CONTRACT = DataContract(
    schema="""
        job_id bigint NOT NULL,
        job_title_short string NOT NULL,
        job_work_from_home boolean NOT NULL,
        job_posted_date date NOT NULL,
        salary_year_avg decimal(10,2),
        salary_currency string""",
    key="job_id",
    ranges={SALARY_COLUMN: (MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY)},
    loaded_at="load_timestamp",
    max_age=timedelta(hours=24),
)


def schema_contract_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Validate the feed against ``FEED_CONTRACT`` and publish it only if every rule passes."""
    store = TableStore(spark, out_dir)
    # Read without an explicit schema, since the files' own types are being validated.
    feed = spark.read.parquet(table_path(data_dir, "job_postings_feed"))
    results = store.table("feed_agreement_findings").overwrite(
        FEED_CONTRACT.check(feed, start_of_day(as_of + timedelta(days=1)))
    )
    failed_rule_count = results.where("NOT passed").count()
    if failed_rule_count:
        logger.warning(
            "the feed breaks %d agreed rules; its load is blocked", failed_rule_count
        )
    else:
        store.table("agreed_feed").overwrite(feed)
    return results
