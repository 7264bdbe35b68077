"""Transactional outbox: commit events with their source rows, then publish them by polling."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from martkit.functions.dates import timestamp_ntz_literal
from martkit.functions.documents import to_json_object
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID, SALARY_COLUMN
from martkit.operators.joins import union_with_label
from martkit.operators.merge import (
    append_missing,
    delete_where,
    find_missing_rows,
    update_where,
)
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import read_table

# Minimum event age before delivery, so that a poll does not race with in-flight writes.
SETTLE_DELAY = timedelta(seconds=5)
PUBLISHED_RETENTION = timedelta(days=7)

POLL_TIMES = (datetime(2024, 3, 20), datetime(2024, 3, 24), datetime(2024, 3, 31))

_EVENT_COLUMNS = (
    "outbox_id",
    "job_id",
    "event_type",
    "payload",
    "created_at",
    "published_at",
)


@dataclass(frozen=True)
class Outbox:
    """Stores postings and their events as two partitions of ``records``, committed atomically."""

    records: Table
    delivered: Table

    def events(self) -> DataFrame:
        """Return pending and recently published events."""
        return self._read("event").select(*_EVENT_COLUMNS)

    def postings(self) -> DataFrame:
        """Return the stored postings, each with the ``change_id`` that created it."""
        return self._read("posting").select("change_id", *POSTING_COLUMNS_WITH_ID)

    def record(self, inserts: DataFrame) -> None:
        """Atomically append change log ``inserts`` and their events, skipping existing ones."""
        postings = inserts.select(
            "change_id", "changed_at", *POSTING_COLUMNS_WITH_ID
        ).distinct()
        if self.records.exists():
            postings = find_missing_rows(postings, self.postings(), ["change_id"])
        event_time = col("changed_at").alias("event_time")
        events = postings.select(
            col("change_id").alias("outbox_id"),
            "job_id",
            lit("JobPostingCreated").alias("event_type"),
            to_json_object(
                "job_id", "job_title_short", SALARY_COLUMN, event_time
            ).alias("payload"),
            col("changed_at").alias("created_at"),
            lit(None).cast("timestamp_ntz").alias("published_at"),
        )
        partitions = {"posting": postings, "event": events}
        self.records.append(union_with_label(self.records.partition_by, partitions))

    def poll(self, now: datetime) -> None:
        """Deliver due events, mark them as published, and purge those past the retention period.

        If an earlier poll failed after delivery, its events are marked without being redelivered.
        """
        events = self._read("event")
        is_due = isnull("published_at") & (
            col("created_at") < timestamp_ntz_literal(now - SETTLE_DELAY)
        )
        due_events = (
            events.where(is_due)
            .select(*_EVENT_COLUMNS)
            .withColumn("published_at", timestamp_ntz_literal(now))
        )
        append_missing(self.delivered, due_events, ["outbox_id"])
        updated_events = update_where(
            events, is_due, {"published_at": timestamp_ntz_literal(now)}
        )
        retained_events = delete_where(
            updated_events,
            col("published_at") < timestamp_ntz_literal(now - PUBLISHED_RETENTION),
        )
        self.records.replace_partitions(retained_events, ["event"])

    def _read(self, kind: str) -> DataFrame:
        return self.records.read_partitions([kind])


def outbox_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_times: Sequence[datetime] = POLL_TIMES,
) -> DataFrame:
    """Record an event per inserted posting, poll at ``poll_times`` and return the outbox events."""
    store = TableStore(spark, out_dir)
    outbox = Outbox(
        store.table("postings_and_outbox", "kind"), store.table("delivered_events")
    )
    outbox.record(
        read_table(spark, data_dir, "job_change_log").where("operation_type = 'INSERT'")
    )
    for poll_time in poll_times:
        outbox.poll(poll_time)
    return outbox.events()
