"""Exceptions that abort a load before any data is published."""


class LoadError(Exception):
    """Raised when a load is aborted. Published data is left unchanged."""


class SchemaError(LoadError):
    """Raised when columns or data types do not match the declared schema."""


class DataQualityError(LoadError):
    """Raised when rows fail a data quality check required for publishing."""
