"""Ingestion jobs for raw JSON: single postings and paginated API responses."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode_outer,
    substring,
)

from martkit.functions.columns import is_true, named, all_not_null
from martkit.functions.documents import (
    boolean_or_word,
    integer_or_digits,
    json_boolean,
    json_integer,
    json_string,
    with_parsed_json,
)
from martkit.functions.numbers import within
from martkit.functions.parsing import (
    ISO_DATE,
    US_DATE,
    parse_amount,
    parse_boolean,
    parse_date,
    parse_integer,
)
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID, read_payloads
from martkit.operators.cleaning import FieldSpec, coerce_records
from martkit.operators.dedup import keep_first, keep_last
from martkit.operators.merge import append_missing
from martkit.plans.lineage import cached
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import MAX_PLAUSIBLE_SALARY, POSTING_COLUMNS, read_table

logger = logging.getLogger(__name__)

# Types vary between producers, so fields are declared as variants and cast individually.
PAYLOAD_SCHEMA = """struct<id: variant, title: variant, salary: variant, remote: variant,
    posted_date: variant, location: variant>"""
PAGE_SCHEMA = """struct<data: array<struct<id: variant, title: variant, salary: variant,
    remote: variant, posted_at: variant, location: variant>>>"""

_LINEAGE_COLUMNS = ("source_name", "load_id")
_LANDING_ORDER = ("extracted_at", "raw_id")


def clean_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads into typed columns, dropping those without an id. Bad fields become null."""
    payload = col("payload")
    columns = {
        "job_id": integer_or_digits(payload["id"]),
        "job_title_short": json_string(payload["title"]),
        "salary_year_avg": integer_or_digits(payload["salary"], signed=True),
        "job_work_from_home": boolean_or_word(payload["remote"]),
        "job_posted_date": parse_date(json_string(payload["posted_date"])),
        "job_location": json_string(payload["location"]),
    }
    return (
        with_parsed_json(payloads, "raw_payload", "payload", PAYLOAD_SCHEMA)
        .select(*named(columns), *_LINEAGE_COLUMNS, *_LANDING_ORDER)
        .where("job_id IS NOT NULL")
    )


def raw_json_to_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a cleaned layer and a fact table, one row per job, from the raw JSON payloads.

    The landing table is never modified, and every row keeps its source and load id for lineage.
    """
    store = TableStore(spark, out_dir)
    payloads = read_payloads(spark, data_dir, "json")
    cleaned_df = store.table("cleaned_payloads").overwrite(clean_payloads(payloads))
    latest_df = keep_last(
        cleaned_df, ["job_id"], _LANDING_ORDER, [*POSTING_COLUMNS, *_LINEAGE_COLUMNS]
    )
    return store.table("postings_from_json").overwrite(latest_df)


def lenient_payload_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON payload leniently and list the fields that fail to parse.

    Unlike the strict load, this accepts padding, thousands separators, fractions and US dates.
    """

    def get_string_field(key: str) -> Column:
        return col("payload")[key].cast("string")

    def parse_salary(value: Column) -> Column:
        return within(parse_amount(value), 0, MAX_PLAUSIBLE_SALARY)

    parse_iso_or_us_date = partial(parse_date, formats=[ISO_DATE, US_DATE])
    field_specs = {
        "job_id": FieldSpec(get_string_field("id"), parse_integer, required=True),
        "job_title_short": FieldSpec(get_string_field("title"), required=True),
        "salary_year_avg": FieldSpec(get_string_field("salary"), parse_salary),
        "job_work_from_home": FieldSpec(
            get_string_field("remote"), parse_boolean, default=False
        ),
        "job_posted_date": FieldSpec(
            get_string_field("posted_date"), parse_iso_or_us_date, required=True
        ),
        "job_location": FieldSpec(get_string_field("location"), default="Unknown"),
    }
    payloads = read_payloads(spark, data_dir, "json")
    coerced_df = coerce_records(
        with_parsed_json(payloads, "raw_payload", "payload", PAYLOAD_SCHEMA),
        field_specs,
    )
    return coerced_df.select(
        "raw_id", *field_specs, array_join("errors", "; ").alias("errors")
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one typed row per record, with its ``position`` and a ``usable`` flag.

    A page without records yields one row with a null position; ``unreadable`` distinguishes a
    malformed page from an empty one.
    """
    record = col("record")
    columns = {
        "job_id": json_integer(record["id"]),
        "job_title_short": json_string(record["title"]),
        "salary_year_avg": json_integer(record["salary"]),
        "job_work_from_home": is_true(json_boolean(record["remote"])),
        "job_posted_date": parse_date(
            substring(json_string(record["posted_at"]), 1, 10)
        ),
        "job_location": coalesce(json_string(record["location"]), lit("")),
    }
    has_required_fields = all_not_null("job_id", "job_title_short", "job_posted_date")
    return (
        with_parsed_json(pages, "raw_payload", "page", PAGE_SCHEMA)
        .select(
            *_LANDING_ORDER,
            isnull("page.data").alias("unreadable"),
            posexplode_outer("page.data").alias("position", "record"),
        )
        .select(*named(columns), *_LANDING_ORDER, "position", "unreadable")
        .withColumn("usable", has_required_fields)
    )


def insert_new_jobs(pages: DataFrame, fact: Table) -> DataFrame:
    """Append the first valid record of each job missing from ``fact``, and return those rows."""
    with cached(flatten_pages(pages)) as records:
        invalid_record_count = count_if(expr("position IS NOT NULL AND NOT usable"))
        skipped_counts = records.agg(
            count_if("unreadable"), invalid_record_count
        ).first()
        logger.info(
            "skipped %d unreadable pages and %d unusable records", *skipped_counts
        )
        order_by = [*_LANDING_ORDER, "position"]
        deduplicated_df = keep_first(
            records.where("usable"), ["job_id"], order_by, POSTING_COLUMNS
        )
        return append_missing(fact, deduplicated_df, ["job_id"])


def api_pages_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the jobs from raw API pages into a copy of the fact table; return the inserted rows.

    Pages overlap and may be refetched, so existing ids are skipped to keep the load idempotent.
    """
    fact = TableStore(spark, out_dir).table("postings_with_api_jobs")
    fact.create_if_missing(
        read_table(spark, data_dir, "job_postings_fact").select(
            *POSTING_COLUMNS_WITH_ID
        )
    )
    return insert_new_jobs(read_payloads(spark, data_dir, "page"), fact)
