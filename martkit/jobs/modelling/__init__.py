"""Jobs that transform postings into analytical data models."""

from martkit.jobs.modelling.facts import (
    banded_fact_model,
    change_actor_resolution,
    hiring_milestones,
    salary_currency_conversion,
)
from martkit.jobs.modelling.keys import posting_key_map
from martkit.jobs.modelling.semantic import salary_rollup, semantic_metrics_cube
from martkit.jobs.modelling.skills import (
    flat_reporting_table,
    posting_documents,
    posting_triples,
    skills_bridge_build,
)
from martkit.jobs.modelling.star import (
    compact_star_load,
    late_employer_placeholders,
    snowflake_salary_by_state,
    star_schema_build,
)
from martkit.jobs.modelling.vault import data_vault_load

__all__ = [
    "banded_fact_model",
    "change_actor_resolution",
    "compact_star_load",
    "data_vault_load",
    "flat_reporting_table",
    "hiring_milestones",
    "late_employer_placeholders",
    "posting_documents",
    "posting_key_map",
    "posting_triples",
    "salary_currency_conversion",
    "salary_rollup",
    "semantic_metrics_cube",
    "skills_bridge_build",
    "snowflake_salary_by_state",
    "star_schema_build",
]
