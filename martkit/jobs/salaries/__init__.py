"""Salary reports."""

from martkit.jobs.salaries.distributions import (
    feed_comparable_postings,
    feed_salary_benchmark,
    median_salary_by_title,
    salary_distribution,
    salary_peers,
    salary_ranks,
    top_paying_postings,
)
from martkit.jobs.salaries.trends import (
    month_over_month_salary,
    monthly_salary_pivot,
    posting_streaks,
    quarterly_posting_crosstab,
    remote_salary_grid,
    rolling_salary,
)

__all__ = [
    "feed_comparable_postings",
    "feed_salary_benchmark",
    "median_salary_by_title",
    "month_over_month_salary",
    "monthly_salary_pivot",
    "posting_streaks",
    "quarterly_posting_crosstab",
    "remote_salary_grid",
    "rolling_salary",
    "salary_distribution",
    "salary_peers",
    "salary_ranks",
    "top_paying_postings",
]
