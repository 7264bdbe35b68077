"""Slowly changing dimensions, bitemporal history, audit trails and point-in-time joins."""

from martkit.jobs.history.audit_trail import posting_change_audit
from martkit.jobs.history.audits import (
    bitemporal_history,
    daily_open_snapshot,
    salaries_as_believed,
    salary_as_known,
)
from martkit.jobs.history.dimensions import (
    scd2_job_history,
    scd2_snapshot_apply,
    scd3_previous_location,
)
from martkit.jobs.history.point_in_time import (
    feature_store_lookup,
    point_in_time_events,
)

__all__ = [
    "bitemporal_history",
    "daily_open_snapshot",
    "feature_store_lookup",
    "point_in_time_events",
    "posting_change_audit",
    "salaries_as_believed",
    "salary_as_known",
    "scd2_job_history",
    "scd2_snapshot_apply",
    "scd3_previous_location",
]
