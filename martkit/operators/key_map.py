"""Compact surrogate keys backed by a persisted mapping table.

Hash keys need no mapping table, but 64-bit hashes collide across billions of members, and longer
hashes widen every fact row. A key map assigns sequential keys from 1 and persists the assignments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, from_json, lit, row_number, spark_partition_id

from martkit.operators.checks import UniqueCheck, enforce_checks
from martkit.operators.joins import lookup_join
from martkit.operators.merge import find_missing_rows
from martkit.plans.lineage import materialise
from martkit.plans.skew import find_hot_keys
from martkit.session import get_shuffle_partitions
from martkit.sources.tables import Table


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Number rows consecutively from ``after`` + 1, sorted by a unique ``order_by``, nulls first.

    Rows are range-partitioned and each partition is numbered by its own task. The partitions are
    materialised before counting, so a task retry cannot move a row to another partition. The driver
    collects only one count per partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    range_df = rows.repartitionByRange(num_partitions, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    range_df = materialise(range_df)
    row_counts = dict(range_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(num_partitions)), initial=after
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_range")]
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return range_df.withColumn(name, offset + local_row_number).drop("_range")


@dataclass(frozen=True)
class KeyMap:
    """Maps each ``natural_key`` to a bigint surrogate ``key`` and the ``load_no`` that added it.

    Natural keys are compared exactly, using null-safe equality.
    """

    table: Table
    natural_key: Sequence[str]
    key: str

    def extend(self, rows: DataFrame, load_no: int) -> None:
        """Assign the next surrogate keys to new natural keys, in ascending natural key order.

        Existing rows are never rewritten. New rows are published atomically, and only after both
        the surrogate and natural keys pass uniqueness checks. Retries are therefore idempotent:
        they add either nothing or exactly the same keys.
        """
        new_keys_df = rows.select(*self.natural_key).distinct()
        max_key = 0
        if self.table.exists():
            new_keys_df = find_missing_rows(
                new_keys_df, self.table.read(), self.natural_key
            )
            max_key = self.table.notes()["greatest_key"]
        numbered_df = number_rows(
            new_keys_df, self.natural_key, self.key, after=max_key
        )
        staged = self.table.stage(numbered_df.withColumn("load_no", lit(load_no)))
        extended = self.table.extended_by(staged)
        checks = {
            "key": UniqueCheck([self.key]),
            "natural key": UniqueCheck(self.natural_key),
        }
        enforce_checks(self.table.read(extended), checks)
        self.table.publish(
            extended, greatest_key=max_key + self.table.read(staged).count()
        )

    def members(self) -> DataFrame:
        """Return every surrogate key with its natural key."""
        return self.table.read().select(self.key, *self.natural_key)

    def attach(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add each row's surrogate key, or null if unmapped. Salt hot keys by ``spread_by``."""
        return attach_surrogate_keys(rows, [self], spread_by)


def attach_surrogate_keys(
    rows: DataFrame, key_maps: Sequence[KeyMap], spread_by: str
) -> DataFrame:
    """Add a surrogate key from each key map. Hot keys are detected on the input, before joining."""
    keyed_df = rows
    for key_map in key_maps:
        hot_keys = find_hot_keys(rows, key_map.natural_key)
        salt_by = spread_by if hot_keys else None
        keyed_df = lookup_join(
            keyed_df,
            key_map.members(),
            key_map.natural_key,
            spread_by=salt_by,
            hot=hot_keys,
        )
    return keyed_df
