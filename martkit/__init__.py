"""Warehouse loading, data modelling, streaming, data quality checks and analytics on PySpark.

``functions`` provides column expressions, ``operators`` and ``streaming`` provide DataFrame
transformations, and ``sources`` handles I/O. ``jobs`` combines them into pipelines for a
job-postings warehouse.
"""

__version__ = "0.1.0"
