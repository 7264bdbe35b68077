from datetime import datetime

from martkit.jobs import quality
from martkit.jobs.quality.data_tests import FEED_CONTRACT, failing_rows
from martkit.sources.warehouse import table_path
from tests.support import assert_same_rows, write_warehouse

CONFORMING_FEED_SQL = """
    SELECT 1L AS job_id, 'Analyst' AS job_title_short, true AS job_work_from_home,
           DATE '2024-03-30' AS job_posted_date, CAST(20000 AS decimal(10,2)) AS salary_year_avg,
           'USD' AS salary_currency, TIMESTAMP_NTZ '2024-03-31' AS load_timestamp"""


def test_failing_rows_match_reported_failure_counts(spark, awkward_dir):
    results = quality.data_test_suite(spark, awkward_dir).collect()
    failure_counts = {result.check_name: result.failing_rows for result in results}
    for check_name in ("salary_range", "company_exists", "bridge_skill_exists"):
        assert (
            failing_rows(spark, awkward_dir, check_name).count()
            == failure_counts[check_name]
            > 0
        )


def test_feed_is_published_only_if_schema_contract_passes(spark, awkward_dir, store):
    quality.schema_contract_check(spark, awkward_dir, store.root)
    assert not store.table("agreed_feed").exists()
    spark.sql(CONFORMING_FEED_SQL).write.parquet(
        table_path(store.path("good"), "job_postings_feed")
    )
    quality.schema_contract_check(spark, store.path("good"), store.root)
    assert store.table("agreed_feed").read().count() == 1


def test_missing_columns_are_reported_as_violations_without_raising(spark):
    feed_df = spark.sql(CONFORMING_FEED_SQL).drop("job_title_short", "load_timestamp")
    violations_df = FEED_CONTRACT.check(feed_df, datetime(2024, 4, 1)).where(
        "NOT passed"
    )
    assert_same_rows(
        violations_df.select("rule"), [("type",), ("not_null",), ("freshness",)]
    )


def test_each_run_appends_dataset_version(spark, awkward_dir, store):
    for _ in range(2):
        quality.dataset_version_record(spark, awkward_dir, store.root)
    versions_df = store.table("dataset_versions").read()
    assert_same_rows(versions_df.select("version_number"), [(1,), (1,), (2,), (2,)])
    assert versions_df.drop("version_number").distinct().count() == 2


def test_daily_heavy_steps_are_sorted_by_bytes_scanned_desc(spark, tmp_path, store):
    steps = [(31, 11), (31, 10), (30, 50), (31, 12)]
    ledger_rows = [
        {
            "ledger_id": i,
            "started_at": datetime(2024, 3, day),
            "bytes_scanned": size_gib * 1024**3,
        }
        for i, (day, size_gib) in enumerate(steps)
    ]
    data_dir = write_warehouse(tmp_path / "data", cost_ledger=ledger_rows)
    quality.cost_attribution(spark, data_dir, store.root)
    assert [row.ledger_id for row in store.table("heavy_steps").read().collect()] == [
        3,
        0,
    ]
