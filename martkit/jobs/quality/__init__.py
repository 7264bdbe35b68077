"""Data quality tests, monitoring and catalogue jobs for the warehouse."""

from martkit.jobs.quality.catalogue import (
    column_profile,
    cost_attribution,
    dataset_version_record,
    lineage_impact,
)
from martkit.jobs.quality.data_tests import data_test_suite, schema_contract_check
from martkit.jobs.quality.feed_health import arrival_delay_profile, log_offset_gaps
from martkit.jobs.quality.lineage import (
    lineage_critical_path,
    lineage_cycle_report,
    lineage_cycles_and_paths,
)
from martkit.jobs.quality.monitors import (
    baseline_anomalies,
    daily_load_monitor,
    freshness_sla,
    quality_scorecard,
    salary_drift,
)
from martkit.jobs.quality.schema_drift import payload_schema_drift

__all__ = [
    "arrival_delay_profile",
    "baseline_anomalies",
    "column_profile",
    "cost_attribution",
    "daily_load_monitor",
    "data_test_suite",
    "dataset_version_record",
    "freshness_sla",
    "lineage_critical_path",
    "lineage_cycle_report",
    "lineage_cycles_and_paths",
    "lineage_impact",
    "log_offset_gaps",
    "payload_schema_drift",
    "quality_scorecard",
    "salary_drift",
    "schema_contract_check",
]
