"""Deterministic deduplication to one row per key.

These operators use aggregations, so rows are reduced map-side and a hot key shuffles only one row
per task. Nulls sort first in ``order_by``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, grouping, max_by, min_by, struct

from martkit.functions.columns import ColumnOrName, first_matching_label
from martkit.plans.lineage import materialise


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and ``value_columns`` (default: all) of each key's last row by ``order_by``."""
    return _deduplicate(df, keys, order_by, value_columns, max_by)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and ``value_columns`` (default: all) of each key's first row by ``order_by``."""
    return _deduplicate(df, keys, order_by, value_columns, min_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str] | None,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    if value_columns is None:
        value_columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*value_columns), struct(*order_by))
    return (
        df.groupBy(*keys).agg(selected_row.alias("_winner")).select(*keys, "_winner.*")
    )


def distinct_values(
    df: DataFrame, column_groups: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Return the distinct values of several disjoint column groups, computed in a single pass."""
    columns = [name for group in column_groups for name in group]
    group_id = first_matching_label(
        {index: grouping(group[0]) == 0 for index, group in enumerate(column_groups)}
    )
    distinct_df = materialise(
        df.groupingSets(column_groups, *columns).agg(group_id.alias("_group"))
    )
    return [
        distinct_df.where(f"_group = {index}").select(*group)
        for index, group in enumerate(column_groups)
    ]


def find_duplicates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the duplicate keys, with their ``record_count`` and any additional ``aggregates``."""
    counts = df.groupBy(*keys).agg(count("*").alias("record_count"), *aggregates)
    return counts.where("record_count > 1")
