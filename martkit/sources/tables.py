"""Parquet tables that follow the write-audit-publish pattern.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite loses the old
data. Every write therefore goes to a new Parquet folder, which becomes visible only once the
table's ``manifest.json`` lists it. Data files are never deleted or modified. A table supports
one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.errors import DataQualityError, SchemaError
from martkit.session import session_settings
from martkit.sources import files
from martkit.sources.schemas import create_literal_df, find_mismatched_columns

# Each open Parquet file has its own buffers, which Spark cannot spill.
MAX_OPEN_FILES = 16
_DEFAULT_ROW_GROUP_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class Manifest:
    """A table's schema, partition column, data folders and custom metadata (``notes``)."""

    schema_json: Mapping[str, Any]
    partition_by: str | None
    folders: Sequence[str]
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)


@dataclass(frozen=True)
class Table:
    """A table stored under ``root``, optionally partitioned by the column ``partition_by``."""

    spark: SparkSession
    root: str
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a published manifest."""
        return files.exists(self.spark, self._manifest_path)

    def manifest(self) -> Manifest:
        """Return the published manifest."""
        if not self.exists():
            raise FileNotFoundError(f"nothing is published under {self.root}")
        return Manifest(**json.loads(files.read_text(self.spark, self._manifest_path)))

    def notes(self) -> Mapping[str, Any]:
        """Return the custom metadata in the published manifest, if any."""
        return self.manifest().notes if self.exists() else {}

    def paths(self, manifest: Manifest) -> list[str]:
        """Return the paths of a manifest's data folders, which any Parquet reader can open."""
        return [f"{self.root}/{folder}" for folder in manifest.folders]

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read the published data, or the data of a staged ``manifest``."""
        manifest = manifest or self.manifest()
        schema = manifest.schema
        if not manifest.folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        paths = self.paths(manifest)
        if not manifest.partition_by:
            return reader.parquet(*paths)
        partitioned_df = reader.option("basePath", f"{self.root}/data").parquet(*paths)
        return partitioned_df.select(*schema.names)

    def partition_values(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return {_parse_partition_value(folder) for folder in self.manifest().folders}

    def read_partitions(self, values: Iterable[Any]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        manifest = self.manifest()
        requested = {str(value) for value in values}
        folders = [
            folder
            for folder in manifest.folders
            if _parse_partition_value(folder) in requested
        ]
        return self.read(replace(manifest, folders=folders))

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the table, or return ``default_df`` if it does not exist yet."""
        return self.read() if self.exists() else default_df

    def stage(self, rows: DataFrame, **options: Any) -> Manifest:
        """Write ``rows`` to a new, unpublished folder, passing ``options`` to the writer."""
        folder = f"data/write_id={uuid.uuid4()}"
        path = f"{self.root}/{folder}"
        writer = rows.write.options(**{"compression": "snappy", **options})
        writer.parquet(path, partitionBy=self.partition_by)
        folders = [folder]
        if self.partition_by:
            names = files.list_names(self.spark, path)
            folders = [f"{folder}/{name}" for name in names if "=" in name]
        return Manifest(rows.schema.jsonValue(), self.partition_by, folders)

    def publish(self, manifest: Manifest, **notes: Any) -> None:
        """Atomically publish ``manifest`` together with the custom metadata in ``notes``."""
        content = json.dumps({**asdict(manifest), "notes": notes})
        files.write_text_atomic(self.spark, self._manifest_path, content)

    def overwrite(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and read them back."""
        staged = self.stage(rows)
        self.publish(staged, **notes)
        return self.read(staged)

    def create_if_missing(self, rows: DataFrame) -> DataFrame:
        """Initialize the table with ``rows`` if it does not exist, then read it."""
        return self.read() if self.exists() else self.overwrite(rows)

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Atomically append ``rows`` and read back only the appended data."""
        staged = self.stage(rows)
        self.publish(self.extended_by(staged), **notes)
        return self.read(staged)

    def replace_partitions(self, rows: DataFrame, values: Iterable[Any]) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, emptying those that have no rows.

        Other partitions are neither read nor rewritten; rows that belong to them raise an error.
        """
        if not self.partition_by:
            raise ValueError(f"{self.root} is not partitioned")
        target_partitions = frozenset(str(value) for value in values)
        staged = self.stage(rows)
        unexpected = {
            _parse_partition_value(folder) for folder in staged.folders
        } - target_partitions
        if unexpected:
            raise DataQualityError(
                f"rows fall outside the replaced partitions: {sorted(unexpected)}"
            )
        self.publish(self.extended_by(staged, target_partitions))

    def extended_by(
        self, staged: Manifest, replaced: frozenset[str] = frozenset()
    ) -> Manifest:
        """Return an unpublished manifest that drops ``replaced`` partitions and adds ``staged``."""
        if not self.exists():
            return staged
        current = self.manifest()
        if current.partition_by != self.partition_by:
            raise SchemaError(f"{self.root} is partitioned by {current.partition_by}")
        old_schema = current.schema
        new_schema = staged.schema
        if mismatched := {
            *find_mismatched_columns(old_schema, new_schema),
            *find_mismatched_columns(new_schema, old_schema),
        }:
            raise SchemaError(
                f"columns differ from those of {self.root}: {sorted(mismatched)}"
            )
        retained = [
            folder
            for folder in current.folders
            if _parse_partition_value(folder) not in replaced
        ]
        return Manifest(
            current.schema_json, self.partition_by, [*retained, *staged.folders]
        )

    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/manifest.json"


def _parse_partition_value(folder: str) -> str | None:
    """Return the value in ``data/write_id=.../column=value``, or None if unpartitioned."""
    _, _, *partition = folder.split("/")
    return unquote(partition[0].partition("=")[2]) if partition else None


def use_concurrent_writers(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Enable concurrent output writers, one open file per partition, within a ``with`` block.

    By default, each task buffers all its rows to sort them by partition. The open files share the
    memory budget of one row group. Above ``MAX_OPEN_FILES`` partitions, writes still use the sort.
    """
    if not 0 < num_partitions <= MAX_OPEN_FILES:
        return nullcontext()
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    row_group_bytes = hadoop_conf.getLong(
        "parquet.block.size", _DEFAULT_ROW_GROUP_BYTES
    )
    settings = {
        # Spark falls back to sorting as soon as this many files are open.
        "spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1),
        "parquet.block.size": str(row_group_bytes // num_partitions),
    }
    return session_settings(spark, settings)


class TableStore:
    """A folder of tables. Without ``root``, uses a scratch folder deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else files.create_scratch_folder(spark)
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the store."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table ``name``, whether or not it has been written yet."""
        return Table(self.spark, self.path(name), partition_by)
