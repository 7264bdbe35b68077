"""Columns derived from the text and date fields of job postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, dayofyear, length, lit, trunc

from martkit.functions.dates import day_start_in_utc, seconds_between
from martkit.functions.text import (
    extract_first_integer,
    contains_any_word,
    get_delimited_field,
    normalize_place_name,
)
from martkit.jobs.common import posted_within
from martkit.sources.warehouse import AS_OF_DATE, read_table

# Matches, for example, "5+ years" or "3 Years".
EXPERIENCE_YEARS_PATTERN = r"(?i)(?<![0-9])([0-9]++)\+?\s*year"


def posting_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise locations, and extract years of experience and role keywords from job titles."""
    return read_table(spark, data_dir, "job_postings_fact").select(
        "job_id",
        normalize_place_name("job_location").alias("location_norm"),
        get_delimited_field("job_location", 2).alias("country_or_state"),
        length("job_title").alias("title_length"),
        extract_first_integer("job_title", [EXPERIENCE_YEARS_PATTERN]).alias(
            "years_required"
        ),
        contains_any_word("job_title", ["engineer", "architect"]).alias(
            "engineer_or_architect"
        ),
    )


def posting_calendar_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF_DATE,
    zone: str = "America/New_York"
) -> DataFrame:
    """Derive age, calendar fields and start of day in ``zone`` (as UTC) for recent postings."""
    posted_date = col("job_posted_date")
    posted_date_utc = day_start_in_utc(posted_date, zone)
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .where(posted_within(30, as_of))
        .select(
            "job_id",
            datediff(lit(as_of), posted_date).alias("days_open"),
            posted_date_utc.alias("posted_date_utc"),
            seconds_between(posted_date_utc, "load_timestamp").alias(
                "load_delay_seconds"
            ),
            trunc(posted_date, "quarter").alias("quarter_start"),
            dayofyear(posted_date).alias("day_of_year"),
        )
    )
