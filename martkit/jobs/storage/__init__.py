"""Partitioning and file layout jobs for read performance, data residency and retention."""

from martkit.jobs.storage.catalog_tables import catalog_table_load, staged_catalog_merge
from martkit.jobs.storage.file_layouts import (
    bucketed_sorted_layout,
    multi_axis_clustering,
    narrow_feed_copy,
    small_file_compaction,
)
from martkit.jobs.storage.partitions import (
    archive_old_postings,
    environment_subsets,
    partitioned_layout,
    residency_split,
    retention_tiers,
)

__all__ = [
    "archive_old_postings",
    "bucketed_sorted_layout",
    "catalog_table_load",
    "environment_subsets",
    "multi_axis_clustering",
    "narrow_feed_copy",
    "partitioned_layout",
    "residency_split",
    "retention_tiers",
    "small_file_compaction",
    "staged_catalog_merge",
]
