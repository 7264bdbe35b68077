"""Query plan utilities for large inputs: hot key detection and lineage truncation."""
