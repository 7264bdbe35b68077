"""Tokenised, masked, encrypted and access-controlled copies of sensitive tables."""

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from martkit.functions.privacy import (
    decrypt,
    encrypt_integer,
    mask_email,
    mask_text,
    token,
)
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID, SALARY_COLUMN, with_geocoding
from martkit.operators.access import GRANT_SCHEMA, apply_access_grants
from martkit.operators.merge import append_missing
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

logger = logging.getLogger(__name__)

# Example only. Anyone who knows the salt can brute-force tokens, so use a secret one in production.
EXAMPLE_SALT = "secret_salt"

# Seed rows for the access table: (principal, access to all rows, region, hidden columns).
DEFAULT_GRANTS = (
    ("mgr_001", False, "us_east", []),
    ("mgr_002", False, "us_south", []),
    ("mgr_002", False, "eu_west", []),
    ("recruiter_all", True, None, []),
    ("analytics_reader", True, None, ["job_id", "job_posted_date"]),
)


def location_tokenisation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    salt: str = EXAMPLE_SALT,
    digest: str = "md5",
) -> DataFrame:
    """Write postings with tokenised locations for analysts, plus a restricted token lookup."""
    if out_dir and salt == EXAMPLE_SALT:
        logger.warning("tokens made with the example salt can be reversed by guessing")
    store = TableStore(spark, out_dir)
    postings = read_table(spark, data_dir, "job_postings_fact").select(
        *POSTING_COLUMNS_WITH_ID
    )
    location_token = token("job_location", salt, digest).alias("location_token")
    token_lookup = (
        postings.select("job_location").dropna().distinct().select("*", location_token)
    )
    append_missing(
        store.table("restricted/location_tokens"), token_lookup, token_lookup.columns
    )
    tokenised = postings.select("*", location_token).drop("job_location")
    return store.table("analysts/postings").overwrite(tokenised)


def employee_data_protection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: bytes | None = None,
) -> DataFrame:
    """Write employees with masked names and emails and encrypted salaries.

    The returned DataFrame also includes the decrypted salary. The key is never persisted. It may
    be omitted when writing to temporary storage, in which case a random key is generated.
    """
    if key is None and out_dir:
        raise ValueError(
            "a lasting table needs a key, or its salaries could never be read"
        )
    key = key or secrets.token_bytes(32)
    protected = read_table(spark, data_dir, "employees").select(
        "employee_id",
        mask_text("employee_name").alias("masked_name"),
        mask_email("email").alias("masked_email"),
        encrypt_integer("salary", key).alias("salary_cipher"),
    )
    stored = (
        TableStore(spark, out_dir).table("protected_employees").overwrite(protected)
    )
    return stored.withColumn(
        "salary_decrypted", decrypt("salary_cipher", key, "bigint")
    )


def secured_postings_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply row- and column-level security to postings for each principal in the access table."""
    access_table = TableStore(spark, out_dir).table("restricted/access")
    grants = access_table.create_if_missing(
        create_literal_df(spark, DEFAULT_GRANTS, GRANT_SCHEMA)
    )
    postings = read_table(spark, data_dir, "job_postings_fact").select(
        "job_id", "job_title_short", SALARY_COLUMN, "job_posted_date", "job_location"
    )
    geocoded = with_geocoding(
        postings, read_table(spark, data_dir, "location_geocoding"), "region_name"
    )
    return apply_access_grants(geocoded, grants, "region_name").drop("region_name")
