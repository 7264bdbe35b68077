"""Approximate aggregations that use bounded memory regardless of row count or cardinality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from martkit.functions.columns import ColumnOrName, all_not_null

# 2**13 retained hashes: at most 64 KiB per sketch, for a standard error of about 1.1%.
DISTINCT_SKETCH_BITS = 13

# A frequent-items sketch that tracks k values has an error of at most this factor * row count / k.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate values into a distinct-count sketch that can be stored and merged.

    A theta sketch keeps the smallest hashes. Unlike with HyperLogLog's streaming estimator, its
    estimate does not depend on the order of rows or merges, so reruns are deterministic.
    """
    return theta_sketch_agg(value, DISTINCT_SKETCH_BITS)


def merged_distinct_count(sketch: ColumnOrName) -> Column:
    """Merge stored sketches and estimate the distinct count of their union."""
    return theta_sketch_estimate(theta_union_agg(sketch, DISTINCT_SKETCH_BITS))


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the exact ``value_count`` and an ``estimate`` for each group and percentile ``pct``.

    The estimate is one of the group's values, with a relative rank error of at most ``rank_error``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(value_col, fractions, math.ceil(1 / rank_error))
    return (
        df.where(all_not_null(value_col))
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(*keys, "value_count", explode("estimates").alias("pct", "estimate"))
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find, in one pass, the values exceeding ``min_share`` of a column's non-null rows per group.

    Returns ``key_column``, ``key_value``, ``approx_rows`` and the exact ``total_rows``. The error
    is under a quarter of ``min_share``, and no value below half of ``min_share`` is reported.
    All columns must have the same type.
    """
    max_tracked = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k = math.ceil(2 / min_share)
    # Merge in two stages so that no single task receives every partition's sketch.
    merge_group = spark_partition_id() % _MERGE_GROUPS
    merge_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        df.unpivot(list(by), list(columns), "key_column", "key_value")
        .dropna()
        .withColumn("merge_group", merge_group)
        .groupBy(*by, "key_column", "merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(key_value, {max_tracked}) AS sketch"),
        )
        .groupBy(*by, "key_column")
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_estimate({merge_expr}, {top_k}) AS top"),
        )
        .select(
            *by,
            "key_column",
            inline("top").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .where(col("approx_rows") > col("total_rows") * min_share * 0.75)
    )
