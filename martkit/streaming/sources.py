"""Streaming sources with an explicit schema and a per-batch limit."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from martkit.sources import files
from martkit.sources.warehouse import SCHEMAS, read_table, table_path

FILES_PER_BATCH = 1000


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file, or the files that appear in a folder, up to ``max_files`` per batch.

    Files are processed in the order they were written, and must not be modified afterwards.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # Spark treats a plain path as a directory, but a glob pattern can also match a single file.
    folder, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}{separator}{{{name}}}", recursiveFileLookup=True)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int
) -> DataFrame:
    """Stream an input table to which new files are added over time."""
    return file_stream(spark, table_path(data_dir, name), SCHEMAS[name], max_files)


@dataclass(frozen=True)
class ReplayableStream:
    """A ``stream`` whose input is retained on disk, so ``stored`` can batch-read all data so far."""

    stream: DataFrame
    stored: Callable[[], DataFrame]

    @classmethod
    def of_table(
        cls, spark: SparkSession, data_dir: str, name: str, max_files: int
    ) -> Self:
        """Open an input table for both streaming and batch reads."""
        stream = table_stream(spark, data_dir, name, max_files)
        return cls(
            stream, lambda: read_table(spark, data_dir, name, recursiveFileLookup=True)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a stateless transformation to both the streaming and the batch DataFrame."""
        return ReplayableStream(func(self.stream), lambda: func(self.stored()))


def json_stream(
    spark: SparkSession,
    source: str,
    options: Mapping[str, object],
    schema: StructType | str,
) -> DataFrame:
    """Stream JSON messages from any source with a ``value`` column, such as 'kafka' or 'text'.

    A message that does not match the schema fails the query before its batch is written.
    """
    messages = spark.readStream.format(source).options(**options).load()
    parsed = from_json(col("value").cast("string"), schema, {"mode": "FAILFAST"})
    return messages.select(parsed.alias("message")).select("message.*")
