"""Jobs that clean, validate and load raw extracts and feed rows into the warehouse."""

from martkit.jobs.ingest.csv_exports import csv_to_parquet_load, quarantine_load
from martkit.jobs.ingest.gated import (
    freshness_gated_load,
    regional_fan_in,
    rule_driven_validation,
)
from martkit.jobs.ingest.json_payloads import (
    api_pages_load,
    lenient_payload_cleanup,
    raw_json_to_fact,
)
from martkit.jobs.ingest.layers import (
    extract_clean_merge,
    medallion_layers,
    recent_postings_enrichment,
)

__all__ = [
    "api_pages_load",
    "csv_to_parquet_load",
    "extract_clean_merge",
    "freshness_gated_load",
    "lenient_payload_cleanup",
    "medallion_layers",
    "quarantine_load",
    "raw_json_to_fact",
    "recent_postings_enrichment",
    "regional_fan_in",
    "rule_driven_validation",
]
