"""Input tables of the job-postings warehouse. Timestamps are timezone-naive and in UTC."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.sources import files

# The most recent load date. Jobs take the current date as an argument so that reruns are
# reproducible, and default to this value.
AS_OF_DATE = date(2024, 3, 31)

# Posting attributes shared by the fact table, the feed and the change log.
POSTING_COLUMNS = (
    "job_title_short",
    "salary_year_avg",
    "job_work_from_home",
    "job_posted_date",
    "job_location",
)

# Annual salaries outside this inclusive range are treated as data entry errors.
MIN_PLAUSIBLE_SALARY = 20_000
MAX_PLAUSIBLE_SALARY = 500_000

POSTING_TYPES = """job_title_short string, salary_year_avg bigint, job_work_from_home boolean,
    job_posted_date date, job_location string"""

SCHEMAS = {
    "job_postings_fact": f"""job_id bigint, company_id bigint, {POSTING_TYPES},
        salary_currency string, job_source string, job_title string, job_description string,
        job_details string,
        required_skills array<struct<skill_name: string, proficiency_level: string>>,
        load_timestamp timestamp_ntz""",
    "job_postings_feed": f"""feed_id bigint, partition_id bigint, log_offset bigint,
        job_id bigint, company_id bigint, {POSTING_TYPES}, job_source string, job_skills string,
        event_time timestamp_ntz, load_timestamp timestamp_ntz""",
    "job_postings_raw": """raw_id bigint, source_name string, payload_format string,
        raw_payload string, extracted_at timestamp_ntz, load_id string""",
    "job_change_log": f"""change_id bigint, job_id bigint, operation_type string,
        changed_at timestamp_ntz, effective_date date, {POSTING_TYPES}, actor_type string,
        actor_id bigint""",
    "candidate_events": """event_id bigint, candidate_id bigint, job_id bigint,
        event_type string, event_timestamp timestamp_ntz, received_at timestamp_ntz""",
    "company_dim": """company_id bigint, company_name string, company_industry string,
        company_size int, company_hq_location string""",
    "skills_job_dim": "job_id bigint, skill_id bigint",
    "skills_dim": "skill_id bigint, skill_name string, skill_type string",
    "employees": """employee_id bigint, employee_name string, email string, manager_id bigint,
        department string, salary bigint, job_title_short string, previous_job_title string""",
    "cost_ledger": """ledger_id bigint, workflow string, run_id string, step_name string,
        started_at timestamp_ntz, rows_processed bigint, bytes_scanned bigint,
        compute_seconds double, estimated_cost_usd decimal(14,4), run_status string,
        source_assets array<string>, target_asset string""",
    "location_geocoding": """location_raw string, location_standardized string, city string,
        state_code string, country string, region_name string, region_residency string,
        loaded_at timestamp_ntz""",
    "currency_rates": """currency_code string, rate_date date, usd_rate decimal(10,6),
        loaded_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder for the table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read an input table with its declared schema, passing ``options`` to the Parquet reader."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_path(data_dir, name), **options
    )


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in ``data_dir`` as a temp view of the same name."""
    for name in SCHEMAS:
        if files.exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
