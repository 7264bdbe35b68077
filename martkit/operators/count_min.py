"""Count-Min sketches (Cormode and Muthukrishnan, 2005), stored as DataFrame rows.

A sketch is a matrix of counters. Each matrix row hashes a value to one of its counters, and the
minimum of a value's counters estimates its frequency. Sketches merge by element-wise addition, so
daily sketches can be stored and then merged over any date range.

Spark's built-in ``count_min_sketch`` returns a binary value that SQL can neither merge nor query.
Here merging is an aggregation, querying is a join, and only non-zero counters are stored.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from martkit.functions.columns import all_not_null
from martkit.operators.joins import lookup_join, overall

# Broadcast a merged sketch if it has at most this many counters (12 bytes each).
MAX_BROADCAST_COUNTERS = 2_000_000


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: ``depth`` rows of ``width`` counters. Merging requires equal dimensions."""

    width: int
    depth: int

    @classmethod
    def within(cls, error: float, confidence: float) -> Self:
        """Size a sketch to overcount by at most ``error`` times the row count, with ``confidence``."""
        if not (0 < error < 1 and 0 < confidence < 1):
            raise ValueError("the error and the confidence must lie between 0 and 1")
        return cls(math.ceil(math.e / error), math.ceil(-math.log(1 - confidence)))

    def sketch(
        self, rows: DataFrame, value_column: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Build a sketch of each group's non-null values, as ``counter`` and ``count`` columns.

        With map-side aggregation, each task shuffles at most one counter matrix per group.
        """
        counters = array(
            *(self._counter(value_column, row_index) for row_index in range(self.depth))
        )
        increments = rows.where(all_not_null(value_column)).select(
            *by, explode(counters).alias("counter")
        )
        return increments.groupBy(*by, "counter").count()

    @staticmethod
    def merge(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Merge sketches into one per group, or into a single sketch by default."""
        return sketches.groupBy(*by, "counter").agg(F.sum("count").alias("count"))

    def look_up(
        self, sketches: DataFrame, rows: DataFrame, value_column: str
    ) -> DataFrame:
        """Add each value's frequency ``estimate`` across ``sketches``, and the ``total``, to ``rows``.

        The total is the exact number of sketched rows. An estimate lies between the true count and
        the total, and is 0 for null. ``value_column`` must have the type of the sketched column.
        """
        merged = self.merge(sketches)
        first_row_count = when(col("counter") < self.width, col("count"))
        total = overall(sketches, zeroifnull(F.sum(first_row_count)))
        can_broadcast = self.width * self.depth <= MAX_BROADCAST_COUNTERS
        count_columns = [f"_count_{row_index}" for row_index in range(self.depth)]
        joined = rows
        for row_index, name in enumerate(count_columns):
            counters = merged.toDF("_counter", name)
            joined = joined.withColumn(
                "_counter", self._counter(value_column, row_index)
            )
            joined = joined.join(
                broadcast(counters) if can_broadcast else counters, "_counter", "left"
            )
        min_count = array_min(array(*map(zeroifnull, count_columns)))
        estimate = when(isnull(value_column), 0).otherwise(min_count)
        return joined.select(
            *rows.columns, estimate.alias("estimate"), total.alias("total")
        )

    def join_size(
        self, left: DataFrame, right: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Estimate the equi-join cardinality of two tables from their sketches, as ``pairs``.

        The result is never an underestimate. At the sketch's confidence level, it overestimates
        by at most the error times the product of the two row counts.
        Groups are matched on ``by``, and groups with no counter in common are omitted.
        """
        merged_sketches = (
            self.merge(sketches, by).withColumnRenamed("count", name)
            for name, sketches in {"_left": left, "_right": right}.items()
        )
        # Use decimal because the pair count of a single hot key can overflow 64 bits.
        inner_product = F.sum(col("_left").cast("decimal(19)") * col("_right")).alias(
            "pairs"
        )
        row_estimates = (
            lookup_join(*merged_sketches, [*by, "counter"], "inner")
            .groupBy(*by, expr(f"counter div {self.width}"))
            .agg(inner_product)
        )
        # If any matrix row has no counters in common, the tables have no values in common.
        estimate = when(count("*") == self.depth, F.min("pairs")).otherwise(0)
        return row_estimates.groupBy(*by).agg(estimate.alias("pairs"))

    def totals(self, sketches: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the exact number of sketched rows per group, as ``total``."""
        first_row = sketches.where(col("counter") < self.width)
        return first_row.groupBy(*by).agg(F.sum("count").alias("total"))

    def _counter(self, value_column: str, row_index: int) -> Column:
        return row_index * self.width + pmod(
            xxhash64(lit(row_index), value_column), self.width
        ).cast("int")
