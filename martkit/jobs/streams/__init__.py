"""Streaming jobs.

Each module contains transformations that accept any streaming DataFrame, and jobs that run them
over the files of an input table. A job processes all available files, at most ``max_files`` per
micro-batch, and then stops. Rerunning it with the same ``out_dir`` resumes with the files that
have arrived since. Results do not depend on file order. Only ``live_dashboard`` runs continuously.
"""

from martkit.jobs.streams.applications import (
    stream_application_enrichment,
    stream_application_match,
)
from martkit.jobs.streams.crawlers import stream_rate_alerts
from martkit.jobs.streams.dashboard import live_dashboard
from martkit.jobs.streams.funnel import stream_funnel_state
from martkit.jobs.streams.loading import (
    consumer_lag,
    stream_exactly_once_load,
    stream_message_dedup,
    stream_versioned_decode,
)
from martkit.jobs.streams.replica import replicate_changes
from martkit.jobs.streams.salary_windows import (
    speed_batch_serving,
    stream_daily_budget,
    stream_industry_totals,
    stream_last_hour_by_location,
    stream_location_sessions,
    stream_title_salary_windows,
)
from martkit.jobs.streams.timeouts import (
    stream_application_timeouts,
    stream_waiting_applications,
)

__all__ = [
    "consumer_lag",
    "live_dashboard",
    "replicate_changes",
    "speed_batch_serving",
    "stream_application_enrichment",
    "stream_application_match",
    "stream_application_timeouts",
    "stream_daily_budget",
    "stream_exactly_once_load",
    "stream_funnel_state",
    "stream_industry_totals",
    "stream_last_hour_by_location",
    "stream_location_sessions",
    "stream_message_dedup",
    "stream_rate_alerts",
    "stream_title_salary_windows",
    "stream_versioned_decode",
    "stream_waiting_applications",
]
