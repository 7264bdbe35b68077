"""Spark jobs for a job-postings warehouse, grouped by area.

A job is a function ``job(spark, data_dir, ...) -> DataFrame`` that reads its input tables from
``data_dir``. Jobs that write tables take ``out_dir`` as the next argument, defaulting to a scratch
directory under ``spark.checkpoint.dir``. Dates and thresholds are keyword arguments.

If a job's default output can be expressed in SQL, a ``<job>.sql`` file next to its module holds
the equivalent DuckDB query, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_AREAS = (
    "ingest",
    "incremental",
    "publishing",
    "streams",
    "history",
    "modelling",
    "storage",
    "privacy",
    "quality",
    "salaries",
    "market",
    "people",
    "text",
    "estimates",
)


def get_jobs_by_area(area: str) -> dict[str, Job]:
    """Return the jobs in ``area``, keyed by name."""
    package = import_module(f"{__name__}.{area}")
    return {name: getattr(package, name) for name in package.__all__}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job for area in JOB_AREAS for name, job in get_jobs_by_area(area).items()
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the SQL query equivalent to ``job``, or None if it has none."""
    sql_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
