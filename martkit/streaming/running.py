"""Run streaming queries with an available-now or a processing-time trigger."""

import json
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryProgress

from martkit.errors import LoadError
from martkit.functions.dates import format_duration
from martkit.session import session_settings
from martkit.sources import files

STREAM_SETTINGS = {
    # Merge sessions before the shuffle, so that a hot key shuffles sessions rather than rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Both are Spark's defaults. Late-row detection relies on the first, and timeouts on the second.
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Retain far more batches than can run between two checks for dropped rows.
    "spark.sql.streaming.numRecentProgressUpdates": "1000",
}
_POLL_INTERVAL_SECONDS = 10

# Queries take their settings from the shared session, so they are started one group at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamingFlow:
    """A stream with its sink and checkpoint location.

    ``recovers_stragglers`` is true if the flow itself handles rows that are behind the watermark.
    """

    writer: DataStreamWriter
    checkpoint: str
    recovers_stragglers: bool = False

    @property
    def loss_marker(self) -> str:
        """The path of the marker file that indicates data loss in this flow."""
        return f"{self.checkpoint}/dropped_rows"


def start(
    spark: SparkSession, flows: Sequence[StreamingFlow], **trigger: Any
) -> list[StreamingQuery]:
    """Start one query per flow, passing any keyword arguments to ``DataStreamWriter.trigger``."""
    _raise_on_data_loss(spark, flows)
    writers = [
        flow.writer.option("checkpointLocation", flow.checkpoint) for flow in flows
    ]
    with _START_LOCK, session_settings(spark, STREAM_SETTINGS):
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in writers
        ]


def run_available_now(spark: SparkSession, flows: Sequence[StreamingFlow]) -> None:
    """Resume the flows from their checkpoints, process all available data, and stop.

    If a watermark drops rows that a flow does not recover, this and all later runs raise
    ``LoadError``.
    """
    queries = start(spark, flows, availableNow=True)

    def check_for_data_loss() -> None:
        for flow, query in zip(flows, queries, strict=True):
            _mark_data_loss(spark, flow, query.recentProgress)

    try:
        for query in queries:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                check_for_data_loss()
    finally:
        for query in queries:
            query.stop()
        check_for_data_loss()
    _raise_on_data_loss(spark, flows)


def _mark_data_loss(
    spark: SparkSession,
    flow: StreamingFlow,
    progress_updates: Sequence[StreamingQueryProgress],
) -> None:
    for batch_progress in () if flow.recovers_stragglers else progress_updates:
        if any(
            operator.numRowsDroppedByWatermark
            for operator in batch_progress.stateOperators
        ):
            files.write_text_atomic(spark, flow.loss_marker, batch_progress.json)


def _raise_on_data_loss(spark: SparkSession, flows: Sequence[StreamingFlow]) -> None:
    if any(files.exists(spark, flow.loss_marker) for flow in flows):
        raise LoadError(
            "rows came out of arrival order and were left out; rebuild in a new folder"
        )


@dataclass(frozen=True)
class BatchLog:
    """A JSON Lines table with one row per ``batch_id``, written without running a Spark job."""

    spark: SparkSession
    folder: str

    def add(self, batch_id: int, values: Mapping[str, Any]) -> None:
        """Record a batch, unless an earlier attempt already recorded it."""
        path = f"{self.folder}/batch-{batch_id}.json"
        if not files.exists(self.spark, path):
            files.make_folder(self.spark, self.folder)
            line = json.dumps({"batch_id": batch_id, **values}, default=str)
            files.write_text_atomic(self.spark, path, line)

    def read(self, columns: str) -> DataFrame:
        """Return ``batch_id`` and ``columns`` (a DDL string) for all recorded batches."""
        files.make_folder(self.spark, self.folder)
        reader = self.spark.read.schema(f"batch_id bigint, {columns}")
        return reader.json(self.folder, pathGlobFilter="*.json")


@contextmanager
def keep_running(
    spark: SparkSession, flow: StreamingFlow, every: timedelta, progress: BatchLog
) -> Iterator[StreamingQuery]:
    """Run a flow on a processing-time trigger, polling even when idle, until the context exits.

    ``progress`` records each batch's ``started_at``, ``duration_seconds`` and ``state_rows``, plus
    any metrics collected with ``observe``. If the query fails, its exception is raised on exit.
    """
    recorder = _ProgressRecorder(flow, progress)
    flow.writer.queryName(flow.checkpoint)
    spark.streams.addListener(recorder)
    try:
        (query,) = start(spark, [flow], processingTime=format_duration(every))
        try:
            yield query
        finally:
            query_error = query.exception()
            query.stop()
            # Listeners are notified asynchronously, so the last batches may not be recorded yet.
            for batch_progress in query.recentProgress:
                recorder.record(batch_progress)
    finally:
        spark.streams.removeListener(recorder)
    if query_error:
        raise query_error
    _raise_on_data_loss(spark, [flow])


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first call may return after a poll that was already in progress and missed the new data.
    query.processAllAvailable()
    query.processAllAvailable()


class _ProgressRecorder(StreamingQueryListener):
    def __init__(self, flow: StreamingFlow, batch_log: BatchLog) -> None:
        self._flow, self._records = flow, batch_log

    def record(self, batch_progress: StreamingQueryProgress) -> None:
        # An idle query also reports progress, using the id of the next batch.
        if (
            batch_progress.name != self._flow.checkpoint
            or "addBatch" not in batch_progress.durationMs
        ):
            return
        _mark_data_loss(self._records.spark, self._flow, [batch_progress])
        values = {
            "started_at": batch_progress.timestamp,
            "duration_seconds": batch_progress.batchDuration / 1000,
            "state_rows": sum(
                operator.numRowsTotal for operator in batch_progress.stateOperators
            ),
        }
        for metrics in (
            json.loads(batch_progress.json).get("observedMetrics", {}).values()
        ):
            values |= metrics
        self._records.add(batch_progress.batchId, values)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self.record(event.progress)

    def onQueryStarted(self, event: object) -> None:
        """Do nothing; only batch progress is recorded."""

    def onQueryTerminated(self, event: object) -> None:
        """Do nothing; only batch progress is recorded."""
