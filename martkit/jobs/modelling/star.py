"""Star and snowflake schemas for job postings."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit, unix_date

from martkit.functions.dates import timestamp_ntz_literal
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID, SALARY_COLUMN, with_geocoding
from martkit.operators.checks import (
    ForeignKeyCheck,
    UniqueCheck,
    validate_and_publish,
    enforce_checks,
)
from martkit.operators.dedup import distinct_values
from martkit.operators.dimensions import Dimension
from martkit.operators.joins import union_all
from martkit.operators.key_map import KeyMap, attach_surrogate_keys
from martkit.operators.merge import insert_ignore
from martkit.operators.timeseries import date_dimension
from martkit.plans.lineage import materialise
from martkit.session import run_concurrently
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

TITLE_DIMENSION = Dimension("job_title_key", ["job_title_short"])
LOCATION = Dimension("location_key", ["job_location"])
ARRANGEMENT_DIMENSION = Dimension(
    "arrangement_key", ["job_work_from_home", "has_salary"]
)
STAR_DIMENSIONS = (TITLE_DIMENSION, LOCATION, ARRANGEMENT_DIMENSION)
DATE_KEY = "date_key"
FACT_TABLE = "fact_postings"

# The snowflake schema normalises locations into a hierarchy: raw location -> state -> country.
STATE_DIMENSION = Dimension("state_key", ["country", "state_code"])
COUNTRY_DIMENSION = Dimension("country_key", ["country"])

# Takes flat postings and each star dimension's distinct values, and adds surrogate keys to both.
KeyAssigner = Callable[
    [DataFrame, Sequence[DataFrame]], tuple[DataFrame, list[DataFrame]]
]


def hashed_keys(
    flat: DataFrame, values: Sequence[DataFrame]
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign surrogate keys by hashing the natural keys, which needs no join or stored state."""
    keyed_postings = flat.select(
        "*", *(dimension.key_column() for dimension in STAR_DIMENSIONS)
    )
    return keyed_postings, [
        dimension.members(df)
        for dimension, df in zip(STAR_DIMENSIONS, values, strict=True)
    ]


def mapped_keys(
    flat: DataFrame, values: Sequence[DataFrame], *, store: TableStore, load_no: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign surrogate keys from the key maps in ``store``, adding any new members.

    Dimension members are retained even when no posting references them any more.
    """
    key_maps = [
        KeyMap(store.table(f"{dim.key}_map"), dim.attributes, dim.key)
        for dim in STAR_DIMENSIONS
    ]
    loads = zip(key_maps, values, strict=True)
    run_concurrently(
        store.spark, *(partial(key_map.extend, df, load_no) for key_map, df in loads)
    )
    return attach_surrogate_keys(flat, key_maps, spread_by="job_id"), [
        key_map.members() for key_map in key_maps
    ]


def build_fact_and_dimensions(
    postings: DataFrame, geocoding: DataFrame, key_assigner: KeyAssigner = hashed_keys
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the fact table and a mapping from key column name to dimension table.

    Postings without a posted date get a null date key.
    """
    flat = postings.select(
        *POSTING_COLUMNS_WITH_ID, isnotnull(SALARY_COLUMN).alias("has_salary")
    )
    date_key = unix_date("job_posted_date").alias(DATE_KEY)
    column_groups = [
        *(dimension.attributes for dimension in STAR_DIMENSIONS),
        ["job_posted_date"],
    ]
    *dimension_values, posted_dates = distinct_values(flat, column_groups)
    keyed_postings, (titles, locations, arrangements) = key_assigner(
        flat, dimension_values
    )
    dimensions = {
        TITLE_DIMENSION.key: titles,
        LOCATION.key: with_geocoding(locations, geocoding, "city", "country"),
        ARRANGEMENT_DIMENSION.key: arrangements,
        DATE_KEY: date_dimension(posted_dates, "job_posted_date").select(date_key, "*"),
    }
    foreign_keys = [dimension.key for dimension in STAR_DIMENSIONS]
    return (
        keyed_postings.select("job_id", *foreign_keys, date_key, SALARY_COLUMN),
        dimensions,
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the postings as a fact table and four dimensions, and return the joined result."""
    fact, dimensions = build_fact_and_dimensions(
        read_table(spark, data_dir, "job_postings_fact"),
        read_table(spark, data_dir, "location_geocoding"),
    )
    return publish_star_schema(TableStore(spark, out_dir), fact, dimensions)


def compact_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reload_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Build the star schema with stable, collision-free surrogate keys numbered from 1.

    The initial load covers postings loaded before ``reload_at`` and the second covers all postings.
    Dimension members keep their keys across loads, so earlier fact extracts still join. Tables and
    columns match ``star_schema_build`` and are written under the 'compact_star' directory.
    """
    store = TableStore(spark, TableStore(spark, out_dir).path("compact_star"))
    postings = read_table(spark, data_dir, "job_postings_fact")
    geocoding = read_table(spark, data_dir, "location_geocoding")

    def load_batch(batch: DataFrame, load_no: int) -> DataFrame:
        key_assigner = partial(mapped_keys, store=store, load_no=load_no)
        return publish_star_schema(
            store, *build_fact_and_dimensions(batch, geocoding, key_assigner)
        )

    # Skip the initial load on reruns so that readers never see its stale data again.
    if not store.table(FACT_TABLE).exists():
        load_batch(
            postings.where(col("load_timestamp") < timestamp_ntz_literal(reload_at)), 1
        )
    return load_batch(postings, 2)


def publish_star_schema(
    store: TableStore, fact: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Publish the output of ``build_fact_and_dimensions`` and return the joined result.

    A dimension is published only if its keys are unique, and the fact table only if it passes
    all foreign key checks.
    """

    def publish_dimension(key: str) -> DataFrame:
        dim_table = store.table(f"dim_{key.removesuffix('_key')}")
        return validate_and_publish(
            dim_table, dimensions[key], {f"{key}_unique": UniqueCheck([key])}
        )

    published = run_concurrently(
        store.spark, *(partial(publish_dimension, key) for key in dimensions)
    )
    dims_by_key = dict(zip(dimensions, published, strict=True))
    fk_checks = {
        f"{key}_exists": ForeignKeyCheck(key, dim_df)
        for key, dim_df in dims_by_key.items()
    }
    fact_table = store.table(FACT_TABLE)
    staged = fact_table.stage(fact)
    fact_df = fact_table.read(staged)
    enforce_checks(
        union_all(distinct_values(fact_df, [[key] for key in dims_by_key])), fk_checks
    )
    fact_table.publish(staged)
    for key, dim_df in dims_by_key.items():
        fact_df = fact_df.join(dim_df, key, "left")
    return fact_df.select(
        *POSTING_COLUMNS_WITH_ID,
        "has_salary",
        TITLE_DIMENSION.key,
        LOCATION.key,
        ARRANGEMENT_DIMENSION.key,
        "city",
        "country",
        *(
            col(date_part).alias(f"posted_{date_part}")
            for date_part in ("year", "quarter", "month")
        ),
    )


def snowflake_salary_by_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise postings into a snowflake schema and report average salary by state and title.

    All spellings of a location map to the same state row, so typos do not split the groups.
    """
    store = TableStore(spark, out_dir)
    postings = read_table(spark, data_dir, "job_postings_fact")
    geocoding = read_table(spark, data_dir, "location_geocoding")
    geocoded = materialise(
        with_geocoding(
            LOCATION.members(postings), geocoding, *STATE_DIMENSION.attributes
        )
    )
    tables = {
        "fact": postings.select(
            "job_id", TITLE_DIMENSION.key_column(), LOCATION.key_column(), SALARY_COLUMN
        ),
        "title": TITLE_DIMENSION.members(postings),
        "location": geocoded.select(
            LOCATION.key, "job_location", STATE_DIMENSION.key_column()
        ),
        "state": STATE_DIMENSION.members(geocoded).select(
            STATE_DIMENSION.key, "state_code", COUNTRY_DIMENSION.key_column()
        ),
        "country": COUNTRY_DIMENSION.members(geocoded),
    }
    fact, titles, locations, states, countries = run_concurrently(
        spark,
        *(
            partial(store.table(f"snowflake/{name}").overwrite, tables[name])
            for name in tables
        ),
    )
    geography = locations.join(states, STATE_DIMENSION.key).join(
        countries, COUNTRY_DIMENSION.key
    )
    return (
        fact.join(geography, LOCATION.key)
        .join(titles, TITLE_DIMENSION.key)
        .groupBy("country", "state_code", "job_title_short")
        .agg(count("*").alias("posting_count"), avg(SALARY_COLUMN).alias("avg_salary"))
    )


def late_employer_placeholders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add placeholder rows to the company dimension for late-arriving companies.

    This keeps inner joins from dropping postings whose ``company_id`` is not in the dimension yet.
    A placeholder is replaced once the real row arrives.
    """
    companies = read_table(spark, data_dir, "company_dim").withColumn(
        "is_placeholder", lit(False)
    )
    source_tables = ("job_postings_fact", "job_postings_feed")
    referenced_ids = union_all(
        [
            read_table(spark, data_dir, name).select("company_id")
            for name in source_tables
        ]
    )
    placeholders = (
        referenced_ids.dropna().distinct().withColumn("is_placeholder", lit(True))
    )
    dim_company = insert_ignore(companies, placeholders, ["company_id"])
    return TableStore(spark, out_dir).table("dim_company").overwrite(dim_company)
