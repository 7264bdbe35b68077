"""Rate-limit alerts for detecting bot-like candidate activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs.streams.timeouts import LATENESS
from martkit.sources.tables import TableStore
from martkit.streaming.rates import RateLimit
from martkit.streaming.running import run_available_now
from martkit.streaming.sinks import to_parquet_sink
from martkit.streaming.sources import FILES_PER_BATCH, ReplayableStream


def stream_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_events: int = 10,
    hours: int = 24,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert when a candidate exceeds ``max_events`` in any sliding window of ``hours``.

    Each candidate gets at most one alert per period of that length (a day by default), identifying
    their first event over the limit. Redelivered events are deduplicated and anonymous events are
    ignored. Events that arrive over a day late go to the side table 'late_rate_events' instead.
    """
    store = TableStore(spark, out_dir)
    rate_limit = RateLimit(
        "candidate_id", "event_id", LATENESS, max_events, timedelta(hours=hours)
    )
    events = ReplayableStream.of_table(spark, data_dir, "candidate_events", max_files)
    alerts_table = store.table("rate_alerts")
    late_events_flow = to_parquet_sink(
        LATENESS.late(events.stream), store.path("late_rate_events")
    )
    run_available_now(spark, [rate_limit.watch(events, alerts_table), late_events_flow])
    return rate_limit.alerts(alerts_table)
