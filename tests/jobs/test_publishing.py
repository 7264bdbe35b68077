from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from martkit.jobs.publishing.dashboards import publish_daily
from martkit.jobs.publishing.outbox import Outbox
from martkit.jobs.publishing.sync import SyncTracker
from martkit.sources.tables import Table
from martkit.sources.warehouse import read_table
from tests.support import assert_same_rows


def test_alerts_when_row_count_drops_over_20_percent(spark, store, caplog):
    for day, row_count in ((1, 100), (2, 80), (3, 63)):
        publish_daily(store, "metrics", spark.range(row_count), date(2024, 1, day))
    assert caplog.messages == ["metrics fell from 80 rows to 63 on 2024-01-03"]
    manifest = store.table("metrics/2024-01-03").notes()
    assert spark.read.parquet(*manifest["files"]).count() == manifest["row_count"] == 63


def test_outbox_delivers_events_exactly_once(spark, awkward_dir, store, monkeypatch):
    def fail_before_marking_delivered(*_):
        raise OSError("stopped after delivering")

    outbox = Outbox(store.table("records", "kind"), store.table("delivered"))
    inserts_df = read_table(spark, awkward_dir, "job_change_log").where(
        "operation_type = 'INSERT'"
    )
    outbox.record(inserts_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", fail_before_marking_delivered)
        outbox.poll(datetime(2024, 3, 1))
    outbox.poll(datetime(2024, 5, 1))
    outbox.poll(datetime(2024, 6, 1))
    outbox.record(inserts_df)
    assert outbox.events().count() == 0
    distinct_ids_df = inserts_df.select("change_id").distinct()
    assert_same_rows(outbox.delivered.read().select("outbox_id"), distinct_ids_df)
    assert_same_rows(outbox.postings().select("change_id"), distinct_ids_df)


def test_sync_retries_only_pending_and_failed_rows(spark, store):
    def make_sender(*rejected_ids: int):
        return lambda df: df.withColumn("acknowledged", ~col("id").isin(*rejected_ids))

    tracker = SyncTracker(store.table("statuses"), store.table("delivered"), "id")
    tracker.sync(spark.range(4), col("id") < 3, make_sender(1, 2))
    tracker.sync(spark.range(5), col("id") < 4, make_sender(0, 2))
    assert_same_rows(tracker.delivered.read(), [(0,), (1,), (3,)])
    assert_same_rows(tracker.retry_set(), [(2, "es_failed", 2), (4, "pending", 0)])
