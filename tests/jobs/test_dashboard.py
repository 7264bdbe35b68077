from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martkit.jobs.streams import live_dashboard
from martkit.jobs.streams.dashboard import LiveDashboard
from martkit.sources.warehouse import table_path
from martkit.streaming.running import catch_up
from martkit.streaming.sources import table_stream
from tests.support import add_file, assert_same_rows

pytestmark = pytest.mark.usefixtures("few_partitions")

FEED = "job_postings_feed"
SENT = datetime(2024, 3, 31)


def posting(title, salary, posted_date=date(2024, 3, 30), delay=0):
    return {
        "job_title_short": title,
        "salary_year_avg": salary,
        "job_posted_date": posted_date,
        "event_time": SENT,
        "load_timestamp": SENT + timedelta(seconds=delay),
    }


def test_single_query_ingests_new_files_and_records_batch_metrics(
    spark, tmp_path, store
):
    source_dir = Path(table_path(tmp_path, FEED))
    dashboard = LiveDashboard(store)
    source_dir.mkdir()

    def ingest_file(name, *rows):
        staged_path = Path(table_path(add_file(tmp_path / name, FEED, rows), FEED))
        staged_path.rename(source_dir / name)
        catch_up(query)

    with dashboard.running(table_stream(spark, str(tmp_path), FEED, 10), 0.2) as query:
        assert dashboard.totals().count() == dashboard.metrics().count() == 0
        ingest_file(
            "first", posting("a", 10, delay=30), posting(None, 5), posting("b", 1, None)
        )
        assert_same_rows(dashboard.totals(), [("a", 1, 10.0, 0), (None, 1, 5.0, 0)])
        ingest_file(
            "second",
            posting("a", None, date(2030, 1, 1)),
            posting(None, 9, date(2024, 3, 29)),
        )
        assert query.isActive
    assert not query.isActive
    assert_same_rows(dashboard.totals(), [("a", 2, 10.0, 1), (None, 1, 5.0, 0)])
    metrics_df = dashboard.metrics().where("duration_seconds > 0 AND wait_seconds > 0")
    metric_columns = (
        "batch_id",
        "input_rows",
        "counted_rows",
        "changed_totals",
        "max_delay_seconds",
    )
    assert_same_rows(
        metrics_df.select(*metric_columns), [(0, 3, 2, 2, 30), (1, 2, 1, 1, 0)]
    )


def test_retried_batch_is_counted_exactly_once(spark, tmp_path, store, monkeypatch):
    data_dir = add_file(tmp_path, FEED, [posting("a", 1)])
    original_write_batch = LiveDashboard.write_batch

    def write_and_fail(dashboard, *args):
        original_write_batch(dashboard, *args)
        raise OSError("stopped before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveDashboard, "write_batch", write_and_fail)
        live_dashboard(spark, data_dir, store.root, interval_seconds=0.2)
    add_file(tmp_path, FEED, [posting("a", 3)])
    totals_df = live_dashboard(
        spark, data_dir, store.root, interval_seconds=0.2, stop_file=data_dir
    )
    assert_same_rows(totals_df, [("a", 2, 2.0)])
    metrics_df = LiveDashboard(store).metrics()
    assert_same_rows(metrics_df.select("batch_id", "input_rows"), [(0, 1), (1, 1)])
