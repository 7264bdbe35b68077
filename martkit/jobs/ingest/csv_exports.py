"""Ingestion jobs for CSV exports from job boards."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    trim,
    when,
)

from martkit.functions.columns import named, all_not_null
from martkit.functions.parsing import (
    ISO_DATE,
    US_DATE,
    normalize_nulls,
    parse_amount,
    parse_boolean,
    parse_date,
    parse_integer,
    split_csv_line,
)
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID, SALARY_COLUMN, read_payloads
from martkit.operators.checks import quarantine, with_error_reason
from martkit.operators.joins import union_with_label
from martkit.plans.lineage import cached
from martkit.sources.schemas import as_schema, enforce_schema
from martkit.sources.tables import TableStore, Table
from martkit.sources.text_files import CORRUPT_RECORD, read_csv, write_csv_lines
from martkit.sources.warehouse import AS_OF_DATE

logger = logging.getLogger(__name__)

EXPORT_SCHEMA = """
    job_id bigint NOT NULL,
    job_title_short string NOT NULL,
    salary_year_avg bigint NOT NULL,
    job_work_from_home boolean NOT NULL,
    job_posted_date date NOT NULL,
    job_location string"""


def split_csv_fields(lines: DataFrame) -> DataFrame:
    """Split ``raw_payload`` into six string columns; all are null if the line is malformed."""
    split_df = lines.withColumn(
        "_fields", split_csv_line("raw_payload", len(POSTING_COLUMNS_WITH_ID))
    )
    fields = {
        name: get("_fields", index)
        for index, name in enumerate(POSTING_COLUMNS_WITH_ID)
    }
    return split_df.withColumns(fields).drop("_fields")


def load_csv_files(
    spark: SparkSession, path: str, target: Table, line_sep: str | None = None
) -> DataFrame:
    """Overwrite ``target`` with the valid lines of the CSV files under ``path``.

    A missing or negative salary becomes 0. A line is skipped if any field cannot be parsed or any
    other required field is missing.
    """
    lines = read_csv(spark, path, EXPORT_SCHEMA, line_end=line_sep)
    lines = lines.withColumns(
        {name: normalize_nulls(trim(name)) for name in POSTING_COLUMNS_WITH_ID}
    )
    salary = parse_amount(coalesce(SALARY_COLUMN, lit("0")))
    parsed_df = lines.withColumns(
        {
            "job_id": parse_integer("job_id"),
            SALARY_COLUMN: when(salary < 0, 0).otherwise(salary),
            "job_work_from_home": parse_boolean("job_work_from_home"),
            "job_posted_date": parse_date("job_posted_date", [ISO_DATE, US_DATE]),
        }
    )
    required_columns = [
        column.name for column in as_schema(EXPORT_SCHEMA) if not column.nullable
    ]
    is_valid = all_not_null(*required_columns) & isnull(CORRUPT_RECORD)
    observation = Observation()
    metrics = {"loaded": count_if(is_valid), "skipped": count_if(~is_valid)}
    valid_df = parsed_df.observe(observation, *named(metrics)).where(is_valid)
    staged_manifest = target.stage(enforce_schema(valid_df, EXPORT_SCHEMA))
    target.publish(staged_manifest, **observation.get)
    logger.info("loaded %(loaded)d lines and skipped %(skipped)d", observation.get)
    return target.read(staged_manifest)


def csv_to_parquet_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw CSV lines with a header to a landing path, then load them as typed Parquet."""
    store = TableStore(spark, out_dir)
    landing_path = store.path(f"csv_landing/{uuid.uuid4()}")
    payloads = read_payloads(spark, data_dir, "csv")
    line_sep = write_csv_lines(
        payloads, landing_path, "raw_payload", POSTING_COLUMNS_WITH_ID
    )
    return load_csv_files(
        spark, landing_path, store.table("exported_postings"), line_sep
    )


def validate_lines(lines: DataFrame, as_of: date) -> DataFrame:
    """Strictly parse each staged line and record its first failed check as the error reason."""
    raw_fields_df = split_csv_fields(lines).withColumns(
        {name: normalize_nulls(name) for name in POSTING_COLUMNS_WITH_ID}
    )
    parsed_df = raw_fields_df.withColumns(
        {
            "_has_salary": isnotnull(SALARY_COLUMN),
            "_has_flag": isnotnull("job_work_from_home"),
            "job_id": parse_integer("job_id"),
            SALARY_COLUMN: parse_integer(SALARY_COLUMN),
            "job_work_from_home": parse_boolean("job_work_from_home"),
            "job_posted_date": parse_date("job_posted_date"),
        }
    )
    error_conditions = {
        "malformed line": expr(
            "job_id IS NULL OR _has_flag AND job_work_from_home IS NULL"
        ),
        "salary not numeric": expr("_has_salary AND salary_year_avg IS NULL"),
        "posted_date is future": col("job_posted_date") > as_of,
        "location is null": isnull("job_location"),
        "unknown": isnull("job_posted_date"),
    }
    return with_error_reason(parsed_df, error_conditions).drop(
        "_has_salary", "_has_flag"
    )


def quarantine_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Load the valid CSV lines and quarantine the rest, so that bad records do not fail the job.

    Returns each line's destination and error reason.
    """
    store = TableStore(spark, out_dir)
    record_columns = ["source_name", "load_id", "raw_payload"]
    lines = read_payloads(spark, data_dir, "csv").select("raw_id", *record_columns)
    with cached(validate_lines(lines, as_of)) as validated_df:
        valid_df, rejected_df = quarantine(
            validated_df, "staging_to_fact", ["raw_id"], record_columns
        )
        fact = store.table("accepted_postings").overwrite(
            valid_df.select("raw_id", *POSTING_COLUMNS_WITH_ID)
        )
        quarantined_df = store.table("quarantined_postings").overwrite(rejected_df)
    logger.info(
        "rejected lines: %s",
        dict(quarantined_df.groupBy("error_reason").count().collect()),
    )
    return union_with_label(
        "destination", {"fact": fact, "quarantine": quarantined_df}
    ).select(
        "raw_id",
        "destination",
        "error_reason",
        "job_id",
        SALARY_COLUMN,
        "job_posted_date",
    )
