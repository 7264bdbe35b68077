"""Test the ingestion jobs. All malformed payloads are synthetic test data."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from martkit.errors import DataQualityError, LoadError
from martkit.jobs import ingest
from martkit.jobs.ingest import gated, layers
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows, list_data_files, write_warehouse

VALID_CSV_LINE = '1,Analyst,"90,000",true,2024-01-05,"Ulm, DE"'


def write_raw_postings(tmp_path, *payloads, payload_format="csv"):
    raw_rows = [
        {"raw_id": raw_id, "payload_format": payload_format, "raw_payload": payload}
        for raw_id, payload in enumerate(payloads)
    ]
    return write_warehouse(tmp_path / "data", job_postings_raw=raw_rows)


def test_csv_load_records_row_counts_and_writes_snappy(spark, tmp_path, store):
    data_dir = write_raw_postings(
        tmp_path, VALID_CSV_LINE, VALID_CSV_LINE, VALID_CSV_LINE[:-1], None, ",,,,,"
    )
    loaded_df = ingest.csv_to_parquet_load(spark, data_dir, store.root)
    assert_same_rows(
        loaded_df, [(1, "Analyst", 90_000, True, date(2024, 1, 5), "Ulm, DE")] * 2
    )
    assert store.table("exported_postings").notes() == {"loaded": 2, "skipped": 3}
    assert all(".snappy." in path.name for path in list_data_files(store.root))


def test_csv_load_isolates_malformed_and_multiline_records(spark, tmp_path):
    header = "job_title_short,job_id,salary_year_avg,job_work_from_home,job_posted_date,job_location"
    lines = (
        header,
        '2,"two\r\nlines",5,true,2024-01-05,',
        f"{VALID_CSV_LINE}\r\n{VALID_CSV_LINE}",
        VALID_CSV_LINE,
    )
    loaded_df = ingest.csv_to_parquet_load(spark, write_raw_postings(tmp_path, *lines))
    titles_df = loaded_df.select("job_id", "job_title_short")
    assert_same_rows(titles_df, [(1, "Analyst"), (2, "two\r\nlines")])


def test_landing_files_preserve_malformed_lines(spark, tmp_path, store):
    ingest.csv_to_parquet_load(
        spark, write_raw_postings(tmp_path, '3,"cut off', VALID_CSV_LINE), store.root
    )
    (landing_file,) = Path(store.path("csv_landing")).rglob("part-*")
    header, *lines = landing_file.read_text().splitlines()
    assert header.startswith("job_id,job_title_short,") and lines == [
        '3,"cut off',
        VALID_CSV_LINE,
    ]


def test_duplicate_json_key_does_not_invalidate_record_or_page(spark, tmp_path):
    template = '{"id": %d, "title": "Old", "posted_at": "2024-01-05"%s}'
    page = (
        f"""{{"data": [{template % (1, "")}, {template % (2, ', "title": "New"')}]}}"""
    )
    df = ingest.api_pages_load(
        spark, write_raw_postings(tmp_path, page, payload_format="page")
    )
    assert_same_rows(df.select("job_id", "job_title_short"), [(1, "Old"), (2, "New")])


def test_quarantine_preserves_raw_payload(spark, tmp_path, store, caplog):
    caplog.set_level(logging.INFO, "martkit")
    ingest.quarantine_load(
        spark, write_raw_postings(tmp_path, VALID_CSV_LINE), store.root
    )
    (quarantined_row,) = store.table("quarantined_postings").read().collect()
    assert quarantined_row.stage == "staging_to_fact"
    assert json.loads(quarantined_row.rejected_json)["raw_payload"] == VALID_CSV_LINE
    assert "{'salary not numeric': 1}" in caplog.text


def test_api_pages_load_is_idempotent(spark, awkward_dir, store):
    assert ingest.api_pages_load(spark, awkward_dir, store.root).count() > 0
    assert ingest.api_pages_load(spark, awkward_dir, store.root).count() == 0


def test_failed_load_resumes_from_staging(
    spark, awkward_dir, store, monkeypatch, published
):
    def failing_merge(fact, staged):
        raise OSError("the target is unavailable")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(layers, "merge_staged", failing_merge)
        ingest.extract_clean_merge(spark, awkward_dir, store.root)
    merged_df = ingest.extract_clean_merge(spark, awkward_dir, store.root)
    assert [len(published[name]) for name in (layers.EXTRACT, layers.STAGING)] == [1, 1]
    next_run_df = ingest.extract_clean_merge(
        spark, awkward_dir, store.root, as_of=date(2024, 4, 1)
    )
    assert_same_rows(next_run_df, merged_df)


def test_stage_fails_when_upstream_stage_has_not_run(store):
    with pytest.raises(LoadError, match=layers.EXTRACT):
        layers.FeedPipelineRun(store, "first").clean()


def test_enrichment_fails_without_writing_when_week_is_empty(spark, awkward_dir, store):
    with pytest.raises(DataQualityError):
        ingest.recent_postings_enrichment(
            spark, awkward_dir, store.root, as_of=date(2030, 1, 1)
        )
    assert not list_data_files(store.root)


def test_stale_dependency_is_reported_and_skips_load(spark, tmp_path, store):
    data_dir = write_warehouse(
        tmp_path / "data",
        location_geocoding=[{"loaded_at": datetime(2024, 3, 30, 23)}],
        job_postings_feed=[
            {"job_id": 1, "load_timestamp": datetime(2024, 3, 30, 17, 59, 59)}
        ],
    )
    status_df = ingest.freshness_gated_load(spark, data_dir, store.root)
    assert_same_rows(status_df, [(*[None] * 6, "stale_job_feeds")])
    assert not list_data_files(store.root)


@pytest.mark.parametrize(("severity", "loaded"), [("error", False), ("warning", True)])
def test_rule_severity_determines_whether_feed_loads(
    spark, awkward_dir, store, severity, loaded
):
    rule = ("feed_id", "min_value", "2", severity, "platform")
    store.table("validation_rules").overwrite(
        create_literal_df(spark, [rule], gated.RULE_SCHEMA)
    )
    violations_df = ingest.rule_driven_validation(spark, awkward_dir, store.root)
    assert_same_rows(
        violations_df.select("feed_id", "team"), [(0, "platform"), (1, "platform")]
    )
    assert store.table("validated_feed").exists() == loaded
