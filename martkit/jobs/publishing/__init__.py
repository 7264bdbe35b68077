"""Publish results to dashboards, databases and other services."""

from martkit.jobs.publishing.dashboards import job_market_daily, remote_high_pay_reports
from martkit.jobs.publishing.outbox import outbox_publish

__all__ = [
    "job_market_daily",
    "outbox_publish",
    "remote_high_pay_reports",
]
