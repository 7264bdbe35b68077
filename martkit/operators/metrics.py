"""Reusable metric definitions that can be aggregated at any grain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping

from martkit.functions.columns import named
from martkit.operators.joins import lookup_join
from martkit.operators.quantiles import count_values, describe_distribution

Grain = Sequence[str]


@dataclass(frozen=True)
class Percentile:
    """A metric for the exact, interpolated percentile of a column."""

    column: str
    fraction: float


Metric = Column | Percentile


def cube(dimensions: Grain) -> list[Grain]:
    """Return every combination of ``dimensions``, including the grand total."""
    sizes = range(len(dimensions), -1, -1)
    return [grain for size in sizes for grain in combinations(dimensions, size)]


def rollup(dimensions: Grain) -> list[Grain]:
    """Return ``dimensions`` and each of its prefixes, including the grand total."""
    return [dimensions[:size] for size in range(len(dimensions), -1, -1)]


def metric_query(
    df: DataFrame, metrics: Mapping[str, Metric], grains: Sequence[Grain]
) -> DataFrame:
    """Compute the metrics for every group at every grain, always from the detail rows.

    Each dimension gets a grouping flag, ``<dimension>_totalled``, which is 1 in rows that aggregate
    over it and 0 otherwise. This distinguishes subtotals from groups whose value is actually null.
    """
    dimensions = list(dict.fromkeys(name for grain in grains for name in grain))
    grouping_flags = {
        f"{name}_totalled": grouping(name).cast("int") for name in dimensions
    }
    keys = [*dimensions, *grouping_flags]
    aggregates = {
        name: metric for name, metric in metrics.items() if isinstance(metric, Column)
    }
    result_df = df.groupingSets(grains, *dimensions).agg(
        *named(grouping_flags), *named(aggregates)
    )
    for name, metric in metrics.items():
        if isinstance(metric, Percentile):
            value = metric.column
            counts_df = (
                count_values(df, dimensions, value)
                .groupingSets([[*grain, value] for grain in grains], *dimensions, value)
                .agg(*named(grouping_flags), F.sum("ties").alias("weight"))
            )
            stats_df = describe_distribution(
                counts_df, keys, value, {name: metric.fraction}, weight="weight"
            )
            result_df = lookup_join(result_df, stats_df.select(*keys, name), keys)
    return result_df.select(*keys, *metrics)
