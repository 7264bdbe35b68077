"""Jobs that process free text and JSON."""

from martkit.jobs.text.details import (
    company_top_benefits,
    job_details_fields,
    nested_skill_salaries,
)
from martkit.jobs.text.fields import posting_calendar_fields, posting_text_cleanup
from martkit.jobs.text.search import (
    posting_search,
    search_index_build,
    stemmed_index_search,
    stemmed_relevance_search,
)

__all__ = [
    "company_top_benefits",
    "job_details_fields",
    "nested_skill_salaries",
    "posting_calendar_fields",
    "posting_search",
    "posting_text_cleanup",
    "search_index_build",
    "stemmed_index_search",
    "stemmed_relevance_search",
]
