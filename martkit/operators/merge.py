"""Insert, update, delete and merge operations that return a table's new state.

All key comparisons are null-safe, so reapplying the same source is idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    floor,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from martkit.functions.columns import ColumnOrName, first_matching_label, is_true, named
from martkit.operators.dedup import keep_last
from martkit.operators.joins import union_with_label, lookup_join, union_all
from martkit.sources.tables import TableStore, Table

# Takes the existing rows and the incoming changes, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

IS_DELETE_COLUMN = "is_removal"

_PARTITION_COLUMN = "part"
_MAX_SEQUENTIAL_ID = 2**40
_SPARSE_ID_PARTITIONS = 4096


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows where ``condition`` is true. All expressions read pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. As in SQL, a null condition keeps the row."""
    return df.where(~is_true(condition))


def find_missing_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return lookup_join(source, target.select(*keys), keys, "left_anti")


def insert_ignore(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert new keys from a source that is unique on ``keys``. Missing columns become null."""
    return union_all([target, find_missing_rows(source, target, keys)])


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete every key in ``changes``, then insert the rows where ``IS_DELETE_COLUMN`` is false."""
    upserts_df = changes.where(~col(IS_DELETE_COLUMN))
    return union_all([find_missing_rows(target, changes, keys), upserts_df]).drop(
        IS_DELETE_COLUMN
    )


def append_missing(table: Table, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the source rows whose key is not yet in the table, and return them."""
    return table.append(
        find_missing_rows(source, table.read(), keys) if table.exists() else source
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames that are unique on ``keys`` into structs ``old`` and ``new``.

    A struct is null when the key is missing from that side.
    """

    def to_structs(df: DataFrame, name: str) -> DataFrame:
        # Null struct fields compare as equal, which makes the join null-safe.
        return df.select(struct(*keys).alias("_key"), struct("*").alias(name))

    return (
        to_structs(old_df, "old")
        .join(to_structs(new_df, "new"), "_key", "full")
        .select("_key.*", "old", "new")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    insert_only: Sequence[str] = (),
    keep_if_null: Sequence[str] = (),
    action: str | None = None,
) -> DataFrame:
    """Update matching rows and insert the others. Both sides must be unique on ``keys``.

    Matched rows keep the target value for ``insert_only`` columns, and for ``keep_if_null`` columns
    where the source is null. ``action`` names an extra column set to 'inserted', 'updated' or
    'kept'.
    """
    is_source_only = isnull("old")
    is_target_only = isnull("new")

    def merge_column(name: str) -> ColumnOrName:
        if name in keys:
            return name
        old_value = col(f"old.{name}")
        new_value = col(f"new.{name}")
        if name in insert_only:
            return when(is_source_only, new_value).otherwise(old_value)
        if name in keep_if_null:
            return coalesce(new_value, old_value)
        return when(is_target_only, old_value).otherwise(new_value)

    columns = {name: merge_column(name) for name in target.columns}
    if action:
        columns[action] = first_matching_label(
            {"inserted": is_source_only, "kept": is_target_only}, "updated"
        )
    return join_old_and_new(target, source.select(*target.columns), keys).select(
        *named(columns)
    )


def upsert_if_newer(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys, and update a row only if the source has a strictly greater ``version``.

    Duplicate source keys resolve to the row with the greatest ``version``, then ``tiebreak``.
    """
    combined_df = union_with_label("_is_target", {True: target, False: source})
    value_columns = [name for name in target.columns if name not in keys]
    return keep_last(
        combined_df, keys, [version, "_is_target", *tiebreak], value_columns
    ).select(*target.columns)


def replace_range(
    target: DataFrame, source: DataFrame, column: str, start: Any, end: Any = None
) -> DataFrame:
    """Replace the target rows with ``column`` in [``start``, ``end``) by those of the source."""
    in_range = col(column) >= start
    if end is not None:
        in_range &= col(column) < end
    return union_all([delete_where(target, in_range), source.where(in_range)])


def snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with structs ``old`` and ``new`` and a ``diff_type``."""
    diff_type = first_matching_label(
        {"added": isnull("old"), "removed": isnull("new")}, "changed"
    )
    joined_df = join_old_and_new(old_df, new_df.select(*old_df.columns), keys)
    return joined_df.where(~equal_null("old", "new")).withColumn("diff_type", diff_type)


def partition_by_id_range(column: str, block_bits: int = 22) -> Column:
    """Partition by id range, which keeps partition size bounded as the table grows.

    Ids too large to be sequential would each create a partition, so they are bucketed into a fixed
    number of partitions instead.
    """
    block = shiftright(zeroifnull(column), block_bits)
    is_sequential = F.abs(block) < _MAX_SEQUENTIAL_ID >> block_bits
    return when(is_sequential, block).otherwise(pmod(block, _SPARSE_ID_PARTITIONS))


def partition_by_period(column: ColumnOrName, days: int = 7) -> Column:
    """Partition by date into periods of ``days`` days."""
    return floor(zeroifnull(unix_date(to_date(column))) / days)


def partition_by_hash(column: str, parts: int = 32) -> Column:
    """Hash-partition the values of a column evenly into ``parts`` partitions."""
    return pmod(xxhash64(column), lit(parts))


class KeyedTable:
    """A table partitioned by ``partition_expr``, a bounded-cardinality function of its key.

    A change reads and rewrites only the partitions that contain its keys.
    """

    def __init__(self, store: TableStore, name: str, partition_expr: Column) -> None:
        self._table = store.table(name, _PARTITION_COLUMN)
        self._part = partition_expr
        self.root = self._table.root

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._table.read().drop(_PARTITION_COLUMN)

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` map to."""
        return self._touched(df)[1]

    def from_first_partition_of(self, df: DataFrame) -> DataFrame:
        """Read all stored partitions at or above the lowest one that ``df`` maps to."""
        min_partition = df.agg(F.min(self._part)).first()[0]
        partitions = (
            () if min_partition is None else map(int, self._table.partition_values())
        )
        return self._table.read_partitions(
            part for part in partitions if part >= min_partition
        ).drop(_PARTITION_COLUMN)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._table.publish(self._table.stage(self._arranged(df)))

    def merge(self, changes: DataFrame, merge_fn: MergeFunction) -> None:
        """Merge ``changes`` using ``merge_fn``, rewriting only the affected partitions."""
        if not self.exists():
            self.overwrite(merge_fn(changes.limit(0), changes))
            return
        partitions, existing_df = self._touched(changes)
        if partitions:
            self._table.replace_partitions(
                self._arranged(merge_fn(existing_df, changes)), partitions
            )

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose key is new, without rewriting existing rows."""
        if self.exists():
            df = find_missing_rows(df, self.partitions_of(df), keys)
        self._table.append(self._arranged(df))

    def _touched(self, df: DataFrame) -> tuple[list[int], DataFrame]:
        partitions = [part for (part,) in df.select(self._part).distinct().collect()]
        return partitions, self._table.read_partitions(partitions).drop(
            _PARTITION_COLUMN
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PARTITION_COLUMN, self._part).hint(
            "rebalance", _PARTITION_COLUMN
        )
