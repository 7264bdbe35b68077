"""Exact order statistics without loading a whole group into a single task.

Spark's ``percentile`` and ``median`` keep all distinct values of a group in one buffer. This module
first counts rows per value, then derives ranks from running sums over those counts.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from martkit.functions.columns import named, all_not_null
from martkit.functions.numbers import weighted_mean
from martkit.operators.joins import lookup_join
from martkit.operators.ordered import OrderedGroups, group_sum, running_sum


def count_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return each group's distinct values with their frequency in ``ties``."""
    frequency = F.sum(weight) if weight else count("*")
    return df.groupBy(*keys, value).agg(frequency.alias("ties"))


def _rank_values(counts_df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add each value's last rank and its group's non-null count. Nulls are not ranked."""
    non_null_count = when(isnotnull(value), col("ties")).otherwise(0)
    groups = OrderedGroups.by_magnitude(keys, [value])
    return groups.scan(
        counts_df,
        _last_rank=running_sum(non_null_count),
        _size=group_sum(non_null_count),
    )


def describe_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    interpolated: Mapping[str, float],
    discrete: Mapping[str, float] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean`` and percentiles of ``value`` per group.

    ``interpolated`` and ``discrete`` map output column names to fractions, as in SQL's
    PERCENTILE_CONT and PERCENTILE_DISC. ``weight`` names an optional frequency weight column. Nulls
    are counted only in ``row_count``.
    """
    group_size = col("_size")

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_last_rank") >= rank, col(value)))

    def interpolate(fraction: Column) -> Column:
        offset = (group_size - 1) * fraction
        lower = value_at_rank(floor(offset) + 1).cast("double")
        return lower + (value_at_rank(ceil(offset) + 1) - lower) * F.max(offset % 1)

    percentiles = {
        name: interpolate(_to_exact_decimal(quantile))
        for name, quantile in interpolated.items()
    }
    for name, quantile in (discrete or {}).items():
        percentiles[name] = value_at_rank(group_size * _to_exact_decimal(quantile))
    ranked_df = _rank_values(count_values(df, keys, value, weight), keys, value)
    return ranked_df.groupBy(*keys).agg(
        F.sum("ties").alias("row_count"),
        F.max(group_size).alias("value_count"),
        weighted_mean(value, "ties").alias("mean"),
        *named(percentiles),
    )


def _to_exact_decimal(fraction: float) -> Column:
    """Convert a fraction to an exact decimal literal; with doubles, 0.07 * 100 would exceed 7."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"{fraction} is not a fraction from 0 to 1")
    return lit(Decimal(str(fraction)))


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Return each group's keys and its interpolated median as ``output_column``."""
    return describe_distribution(df, keys, value, {output_column: 0.5}).select(
        *keys, output_column
    )


def impute_median(
    df: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, a copy of ``value`` with nulls replaced by the group median."""
    joined_df = lookup_join(df, compute_medians(df, keys, value, output_column), keys)
    return joined_df.withColumn(
        output_column, coalesce(col(value).cast("double"), output_column)
    )


def equal_count_buckets(
    df: DataFrame, keys: Sequence[str], value: str, num_buckets: int
) -> DataFrame:
    """Split each group into ``num_buckets`` buckets like NTILE, without numbering individual rows.

    Returns the keys, a 1-based ``bucket``, ``value`` and ``ties``, the number of rows with that
    value in that bucket. Larger buckets come first, and equal values may span a bucket boundary.
    """
    counts_df = count_values(df.where(all_not_null(value)), keys, value)
    group_size = col("_size")
    bucket = col("bucket")
    last_rank = col("_last_rank")

    def bucket_end_rank(bucket_no: Column) -> Column:
        return bucket_no * expr(f"_size div {num_buckets}") + least(
            bucket_no, group_size % num_buckets
        )

    start_rank = greatest(last_rank - col("ties"), bucket_end_rank(bucket - 1))
    return (
        _rank_values(counts_df, keys, value)
        .withColumn("bucket", explode(sequence(lit(1), lit(num_buckets))))
        .select(
            *keys,
            bucket,
            value,
            (least(last_rank, bucket_end_rank(bucket)) - start_rank).alias("ties"),
        )
        .where("ties > 0")
    )
