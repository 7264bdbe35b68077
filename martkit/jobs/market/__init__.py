"""Reports on employers, locations and skills."""

from martkit.jobs.market.employers import (
    application_weighted_salary,
    company_hiring_summary,
    cross_border_rate,
    market_set_comparison,
    postings_without_applications,
)
from martkit.jobs.market.skills import (
    required_skills_by_location,
    similar_jobs_by_skills,
    skill_demand,
    skill_pairs,
)

__all__ = [
    "application_weighted_salary",
    "company_hiring_summary",
    "cross_border_rate",
    "market_set_comparison",
    "postings_without_applications",
    "required_skills_by_location",
    "similar_jobs_by_skills",
    "skill_demand",
    "skill_pairs",
]
