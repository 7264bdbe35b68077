"""Retry-safe incremental loads that keep tables up to date without a full rebuild."""

from martkit.jobs.incremental.change_capture import (
    change_extract,
    change_log_recovery,
    time_travel_restore,
)
from martkit.jobs.incremental.daily import daily_catchup_load, window_backfill
from martkit.jobs.incremental.high_water_mark import high_water_mark_load
from martkit.jobs.incremental.merges import (
    deterministic_upsert,
    lookback_merge,
    merge_if_newer,
)
from martkit.jobs.incremental.safe_changes import (
    canary_rollout,
    schema_migration,
    validated_change_batches,
)
from martkit.jobs.incremental.summaries import (
    daily_summary_refresh,
    log_replay_correction,
)

__all__ = [
    "canary_rollout",
    "change_extract",
    "change_log_recovery",
    "daily_catchup_load",
    "daily_summary_refresh",
    "deterministic_upsert",
    "high_water_mark_load",
    "log_replay_correction",
    "lookback_merge",
    "merge_if_newer",
    "schema_migration",
    "time_travel_restore",
    "validated_change_batches",
    "window_backfill",
]
