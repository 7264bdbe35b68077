"""Query a change data capture (CDC) log of inserts, updates and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from martkit.functions.dates import timestamp_ntz_literal
from martkit.operators.asof import asof_join
from martkit.operators.dedup import keep_last
from martkit.operators.joins import union_with_label

DELETE = "DELETE"


@dataclass(frozen=True)
class ChangeLog:
    """A CDC log in which each entry holds the full after-image of a row.

    Entries are ordered by ``time``, then ``sequence``. They may arrive out of order or be
    duplicated. Any operation other than 'DELETE' is an upsert of the row's ``values``.
    """

    entries: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    time: str = "changed_at"
    sequence: str = "change_id"
    operation: str = "operation_type"

    @property
    def order(self) -> list[str]:
        return [self.time, self.sequence]

    @property
    def is_delete(self) -> Column:
        return col(self.operation).eqNullSafe(DELETE)

    def with_entries(self, entries: DataFrame) -> Self:
        """Return a log with the same column configuration and the given entries."""
        return replace(self, entries=entries)

    def where(self, condition: Column) -> Self:
        """Filter the log to entries that match ``condition``."""
        return self.with_entries(self.entries.where(condition))

    def after(self, start: datetime) -> Self:
        """Filter the log to entries strictly after ``start``."""
        return self.where(col(self.time) > timestamp_ntz_literal(start))

    def until(self, end: datetime) -> Self:
        """Filter the log to entries at or before ``end``."""
        return self.where(col(self.time) <= timestamp_ntz_literal(end))

    def last_entries(self, *period_columns: str) -> DataFrame:
        """Return the latest entry per key, or per key and ``period_columns`` if given."""
        columns = [*self.order, self.operation, *self.values]
        payload_columns = [name for name in columns if name not in period_columns]
        return keep_last(
            self.entries, [*self.keys, *period_columns], self.order, payload_columns
        )

    def state(self) -> DataFrame:
        """Return the state of the table after applying all entries."""
        return (
            self.last_entries().where(~self.is_delete).select(*self.keys, *self.values)
        )

    def net_changes(self) -> DataFrame:
        """Return each key's latest entry and the number of distinct entries it ``superseded``."""
        columns = [*self.order, self.operation, *self.values]
        return (
            self.entries.select(*self.keys, *columns)
            .distinct()
            .groupBy(*self.keys)
            .agg(
                F.max(struct(*columns)).alias("_last"),
                (count("*") - 1).alias("superseded"),
            )
            .select(*self.keys, "_last.*", "superseded")
        )

    def apply_to(self, snapshot: DataFrame, snapshot_time_column: str) -> DataFrame:
        """Roll a snapshot forward, applying only entries after a row's ``snapshot_time_column``.

        ``from_snapshot`` is true for output rows that the log did not modify.
        """
        snapshot_rows = snapshot.select(
            *self.keys, *self.values, col(snapshot_time_column).alias(self.time)
        )
        combined = union_with_label(
            "from_snapshot", {True: snapshot_rows, False: self.entries}
        )
        order_by = [self.time, "from_snapshot", self.sequence]
        latest = keep_last(
            combined,
            self.keys,
            order_by,
            [*self.values, "from_snapshot", self.operation],
        )
        return latest.where(~self.is_delete).drop(self.operation)

    def attach_to(
        self, df: DataFrame, time_column: str, *, drop_copies: bool = False
    ) -> DataFrame:
        """As-of join each row to the values and time of the entry in effect at ``time_column``.

        ``existed`` is false if there was no such entry or if it was a delete.
        """
        versions = self.entries.select(
            *self.keys, *self.order, *self.values, (~self.is_delete).alias("existed")
        )
        joined = asof_join(
            df,
            versions,
            self.keys,
            time_column,
            self.time,
            tiebreak=[self.sequence],
            drop_copies=drop_copies,
        )
        return joined.drop(self.sequence).fillna({"existed": False})
