"""Reports on staff and candidates."""

from martkit.jobs.people.candidates import (
    application_attribution,
    candidate_daily_activity,
    candidate_sessions,
    cohort_retention,
    repeated_event_runs,
    strict_funnel,
)
from martkit.jobs.people.staff import (
    career_ladder,
    department_top_earners,
    duplicate_emails,
    manager_team_pay,
    org_hierarchy,
)

__all__ = [
    "application_attribution",
    "candidate_daily_activity",
    "candidate_sessions",
    "career_ladder",
    "cohort_retention",
    "department_top_earners",
    "duplicate_emails",
    "manager_team_pay",
    "org_hierarchy",
    "repeated_event_runs",
    "strict_funnel",
]
