"""Tables registered in the Spark catalog under a stable name, for SQL readers in any session.

Overwriting Parquet in place breaks concurrent queries, and a failed write loses the old data. Each
load therefore writes a new folder and then updates the table or partition location in the catalog.
Staging tables also get a new folder per run, so truncation only removes that run's data.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.errors import DataQualityError, LoadError, SchemaError
from martkit.sources import files
from martkit.sources.schemas import as_schema, enforce_schema
from martkit.sources.tables import TableStore

_TABLE_COMMENT = "Maintained by martkit."
_LAST_LOAD = "last_load"
_ACCEPTED = "_ACCEPTED"


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


class _CatalogEntry:
    """A Parquet table in the catalog, with its files under ``store``."""

    def __init__(self, store: TableStore, name: str) -> None:
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not of the form table or database.table")
        self._spark, self._store = store.spark, store
        self.name = (
            name if "." in name else f"{store.spark.catalog.currentDatabase()}.{name}"
        )

    def read(self, session: SparkSession | None = None) -> DataFrame:
        """Refresh the table's metadata and read it by name, optionally in another ``session``."""
        session = session or self._spark
        session.catalog.refreshTable(self.name)
        return session.table(self.name)

    def _declare(
        self, schema: StructType, clauses: str = "", may_grow: bool = False
    ) -> StructType:
        """Create the table if needed, and validate that martkit owns it and its schema matches.

        With ``may_grow``, the table may lack trailing columns of ``schema``, which are returned.
        """
        columns = schema.toNullable()
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns.toDDL()}) "
            f"USING parquet COMMENT '{_TABLE_COMMENT}' {clauses}"
        )
        if self._spark.catalog.getTable(self.name).description != _TABLE_COMMENT:
            raise LoadError(f"{self.name} belongs to someone else")
        existing = self._spark.catalog.listColumns(self.name)
        requested = [
            (column.name, column.dataType.simpleString()) for column in columns
        ]
        expected = requested[: len(existing)] if may_grow else requested
        if [(column.name, column.dataType) for column in existing] != expected:
            raise SchemaError(
                f"{self.name} has other columns than {columns.simpleString()}"
            )
        return columns[len(existing) :]

    def _point_at(self, folder: str, partition_spec: str = "") -> None:
        self._spark.sql(
            f"ALTER TABLE {self.name} {partition_spec} SET {self._location(folder)}"
        )

    def _location(self, folder: str) -> str:
        return (
            f"LOCATION {_quote_sql_string(files.qualified_path(self._spark, folder))}"
        )


class CatalogTable(_CatalogEntry):
    """A table loaded by atomic full refresh. Readers see either the old data or the new data.

    The store also records the current folder, since an in-memory catalog is lost on restart. The
    table is external, so dropping it removes only the catalog entry and leaves the data files.
    """

    def __init__(self, store: TableStore, name: str) -> None:
        super().__init__(store, name)
        self._stored = store.table(self.name)

    def refresh(self, df: DataFrame, *, add_columns: bool = False) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        With ``add_columns``, ``df`` may have new trailing columns. Any other schema change would
        break downstream queries and is rejected before any data is written.
        """
        empty_folder = f"{self._stored.root}/empty"
        files.make_folder(self._spark, empty_folder)
        self._declare(df.schema, self._location(empty_folder), may_grow=add_columns)
        self._stored.overwrite(df)
        self._show_stored()

    def create_if_missing(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, or re-register its existing data in the catalog."""
        if self._stored.exists():
            self._show_stored()
        else:
            self.refresh(df)

    def _show_stored(self) -> None:
        """Sync the catalog with the manifest. New columns are null until the location is set."""
        manifest = self._stored.manifest()
        (folder,) = self._stored.paths(manifest)
        if new_columns := self._declare(
            manifest.schema, self._location(folder), may_grow=True
        ):
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        self._point_at(folder)


class PartitionedTable(_CatalogEntry):
    """A table of ``columns`` plus the date column ``partition_by``, overwritten per partition.

    Each load is plain partitioned Parquet under ``folder``. The catalog maps each partition to its
    load, so any reader gets partition pruning. If the catalog has missed loads, after an
    interruption or because there is no metastore, it is synced on next use. ``name`` defaults to
    the folder name plus a hash of its location.
    """

    def __init__(
        self,
        store: TableStore,
        folder: str,
        columns: str,
        partition_by: str,
        name: str | None = None,
    ) -> None:
        self.root = files.qualified_path(store.spark, store.path(folder))
        self.partition_by = partition_by
        self._schema = as_schema(f"{columns}, {partition_by} date")
        self._tag = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        super().__init__(store, name or re.sub(r"(?a)\W", "_", f"{folder}_{self._tag}"))

    def read(self, session: SparkSession | None = None) -> DataFrame:
        """Sync the table's partitions and read it by name, optionally in another ``session``."""
        self._exchange_partitions()
        return super().read(session)

    def create_if_missing(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, including null dates, unless it is already loaded."""
        if not any(self._accepted_loads()):
            self._accept(self._write_load(df))

    def replace_partitions(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, emptying those that have no rows.

        Other partitions are neither read nor rewritten; rows that belong to them raise an error.
        Each partition is replaced atomically.
        """
        self._exchange_partitions()
        load_path = self._write_load(df)
        target_partitions = set(map(str, dates))
        written_partitions = self._partitions_in(load_path)
        if unexpected := written_partitions - target_partitions:
            raise DataQualityError(
                f"rows fall outside the replaced partitions: {sorted(unexpected)}"
            )
        for value in target_partitions - written_partitions:
            files.make_folder(self._spark, f"{load_path}/{self.partition_by}={value}")
        self._accept(load_path)

    def _write_load(self, df: DataFrame) -> str:
        load_numbers = (int(path.rpartition("-")[2]) for path in self._loads())
        load_path = f"{self.root}/load-{max(load_numbers, default=0) + 1:08}"
        enforce_schema(df, self._schema).write.parquet(
            load_path, partitionBy=self.partition_by
        )
        return load_path

    def _accept(self, load_path: str) -> None:
        files.write_text(self._spark, f"{load_path}/{_ACCEPTED}", "")
        self._exchange_partitions()

    def _exchange_partitions(self) -> None:
        """Set each partition's location to the latest committed load that contains it."""
        pending_loads = list(self._accepted_loads(after=self._last_known_load()))
        if not pending_loads:
            return
        column, sql = self.partition_by, self._spark.sql
        latest_loads = {
            value: path for path in pending_loads for value in self._partitions_in(path)
        }
        registered = {
            row.partition for row in sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        add_clauses = []
        for value, load_path in latest_loads.items():
            partition_spec = f"PARTITION ({column} = '{value}')"
            folder = f"{load_path}/{column}={value}"
            if f"{column}={value}" in registered:
                self._point_at(folder, partition_spec)
            else:
                add_clauses.append(
                    f"{partition_spec} LOCATION {_quote_sql_string(folder)}"
                )
        if add_clauses:
            sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
        sql(f"ALTER TABLE {self.name} SET {self._noting(pending_loads[-1])}")

    def _last_known_load(self) -> str:
        """Create the table if needed and return the path of the last load in the catalog."""
        clauses = f"PARTITIONED BY ({self.partition_by}) LOCATION {_quote_sql_string(self.root)}"
        self._declare(self._schema, f"{clauses} {self._noting(self.root)}")
        last_load = (
            self._spark.sql(f"SHOW TBLPROPERTIES {self.name} ({_LAST_LOAD})")
            .first()
            .value
        )
        if not last_load.startswith(self._tag):
            raise LoadError(f"{self.name} is stored in another folder than {self.root}")
        return self.root + last_load.removeprefix(self._tag)

    def _noting(self, load_path: str) -> str:
        # Store the root's hash instead, since Spark redacts values containing 'url' or 'token'.
        return f"TBLPROPERTIES ({_LAST_LOAD} = '{self._tag}{load_path.removeprefix(self.root)}')"

    def _loads(self) -> list[str]:
        if not files.exists(self._spark, self.root):
            return []
        names = files.list_names(self._spark, self.root)
        return [
            f"{self.root}/{name}" for name in names if re.fullmatch(r"load-\d{8}", name)
        ]

    def _accepted_loads(self, after: str = "") -> Iterator[str]:
        newer_loads = (path for path in self._loads() if path > after)
        return (
            path
            for path in newer_loads
            if files.exists(self._spark, f"{path}/{_ACCEPTED}")
        )

    def _partitions_in(self, load_path: str) -> set[str]:
        names = files.list_names(self._spark, load_path)
        return {name.partition("=")[2] for name in names if "=" in name}


class StagingTable(_CatalogEntry):
    """A table that holds the rows of one run and is empty between runs."""

    @contextmanager
    def holding(self, df: DataFrame, *extra_dfs: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` and ``extra_dfs`` for a ``with`` block, and truncate the table on success.

        On failure, the rows are kept for debugging until the next run replaces them.
        """
        self._declare(df.schema)
        folder = self._store.path(f"{self.name}/run-{uuid.uuid4().hex}")
        files.make_folder(self._spark, folder)
        self._point_at(folder)
        df.write.insertInto(self.name, overwrite=True)
        for extra_df in extra_dfs:
            extra_df.select(*df.columns).write.insertInto(self.name)
        yield self.read()
        self._spark.sql(f"TRUNCATE TABLE {self.name}")
