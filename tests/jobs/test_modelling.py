from datetime import datetime

from martkit.jobs import modelling
from martkit.jobs.modelling.vault import JobVault
from martkit.sources.warehouse import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_sample_data_dir,
    write_warehouse,
)

FLAT_POSTINGS_SQL = """
    SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
           job_location, salary_year_avg IS NOT NULL AS has_salary, city, country,
           year(job_posted_date)::INT AS posted_year,
           quarter(job_posted_date)::INT AS posted_quarter,
           month(job_posted_date)::INT AS posted_month
    FROM job_postings_fact LEFT JOIN location_geocoding ON job_location = location_raw"""
DIMENSION_KEYS = {
    "job_title_key": ["job_title_short"],
    "location_key": ["job_location"],
    "arrangement_key": ["job_work_from_home", "has_salary"],
}


def test_star_schema_matches_flat_postings_with_stable_surrogate_keys(
    spark, awkward_dir, store
):
    star_df = modelling.star_schema_build(spark, awkward_dir, store.root)
    assert_matches_sql(star_df.drop(*DIMENSION_KEYS), FLAT_POSTINGS_SQL, awkward_dir)
    all_rows = star_df.union(
        modelling.star_schema_build(spark, get_sample_data_dir("sf0.001"))
    ).collect()
    for key_col, attribute_cols in DIMENSION_KEYS.items():
        key_pairs = {
            (row[key_col], tuple(row[col] for col in attribute_cols))
            for row in all_rows
        }
        surrogate_keys, natural_keys = map(set, zip(*key_pairs, strict=True))
        assert None not in surrogate_keys and len(surrogate_keys) == len(
            natural_keys
        ) == len(key_pairs)
    dim_date_df = store.table("dim_date").read()
    assert dim_date_df.selectExpr(
        "count(*) = max(date_key) - min(date_key) + 1"
    ).first()[0]


def test_compact_keys_are_stable_when_dimension_members_change(
    spark, tmp_path, store, published
):
    def load(dir_name, *locations):
        posting = {"job_title_short": "Analyst", "load_timestamp": datetime(2023, 1, 1)}
        rows = [
            posting | {"job_id": i, "job_location": loc}
            for i, loc in enumerate(locations)
        ]
        data_dir = write_warehouse(tmp_path / dir_name, job_postings_fact=rows)
        star_df = modelling.compact_star_load(spark, data_dir, store.root)
        return star_df.select("job_location", "location_key")

    assert_same_rows(
        load("first", "Ulm", None, "Bonn"), [(None, 1), ("Bonn", 2), ("Ulm", 3)]
    )
    assert_same_rows(load("later", "Ulm", "Aalen"), [("Ulm", 3), ("Aalen", 4)])
    initial_fact_df, _, _ = published["fact_postings"]
    assert (
        initial_fact_df.join(published["dim_location"][-1], "location_key").count() == 3
    )


def test_incremental_vault_load_matches_full_load_and_is_idempotent(
    spark, awkward_dir, store
):
    feed_df = read_table(spark, awkward_dir, "job_postings_feed")
    vault = JobVault(store)
    vault.load(feed_df.where("load_timestamp < DATE '2024-03-15'"))
    vault.load(feed_df.where("load_timestamp >= DATE '2024-03-15'"))
    incremental_df = vault.current_view()
    vault.load(feed_df)
    assert_same_rows(incremental_df, modelling.data_vault_load(spark, awkward_dir))
    assert_same_rows(vault.current_view(), incremental_df)


def test_banded_model_sorts_by_date_desc_and_registers_sql_functions(
    spark, awkward_dir, store
):
    modelling.banded_fact_model(spark, awkward_dir, store.root)
    rows_per_file = [
        spark.read.parquet(str(path)).collect() for path in list_data_files(store.root)
    ]
    posted_dates = [row.job_posted_date for rows in rows_per_file for row in rows]
    assert posted_dates == sorted(posted_dates, reverse=True)
    assert spark.sql("SELECT salary_band(60000), seniority_band(NULL)").first() == (
        "mid",
        "Entry",
    )


def test_flat_reporting_table_is_registered_as_view(spark, awkward_dir):
    flat_df = modelling.flat_reporting_table(spark, awkward_dir)
    assert_same_rows(spark.table("job_postings_flat"), flat_df)
