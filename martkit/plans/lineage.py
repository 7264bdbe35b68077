"""Materialise or cache a DataFrame for reuse, in ways that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation

from martkit.sources.files import create_scratch_folder


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to shared scratch storage and reading back.

    Unlike a checkpoint, Parquet gives Spark accurate size statistics for choosing a join
    strategy, and lets later steps prune columns.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_and_measure(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialise ``rows`` and compute the aggregate ``measure`` in the same pass."""
    observation = Observation()
    materialised = materialise(rows.observe(observation, measure.alias("measure")))
    return materialised, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
