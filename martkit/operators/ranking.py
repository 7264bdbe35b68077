"""Ranking, top-N queries and peer comparisons within groups."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    desc,
    greatest,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from martkit.functions.columns import ColumnOrName, all_not_null
from martkit.operators.joins import lookup_join, overall
from martkit.operators.ordered import (
    OrderedGroups,
    lead,
    group_sum,
    last_known,
    next_known,
    lag,
    row_number,
    running_sum,
)
from martkit.operators.quantiles import count_values
from martkit.plans.lineage import materialise
from martkit.plans.skew import find_hot_keys

_LOWER_EDGE, _VALUE, _UPPER_EDGE = range(3)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so skewed groups are truncated on the map side.
    """
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_no).where(col("place") <= n)


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, offset: int = 0
) -> DataFrame:
    """Return ``n`` rows after skipping ``offset``, with the global row number in ``place``."""
    limit = offset + n
    top_df = top_n_per_group(df.orderBy(*order_by).limit(limit), [], order_by, limit)
    return top_df.where(col("place") > offset)


def top_values_per_group(
    df: DataFrame, keys: Sequence[str], value: str, n: int
) -> DataFrame:
    """Return all rows in their group's top ``n`` distinct values, dense-ranked in ``place``."""
    distinct_df = df.select(*keys, value).where(all_not_null(value)).distinct()
    top_df = top_n_per_group(distinct_df, keys, [desc(value)], n)
    return lookup_join(df, top_df, [*keys, value], "inner")


def nth_highest(df: DataFrame, value: str, n: int) -> DataFrame:
    """Return one row with the ``n``-th highest distinct value, or null if there are fewer."""
    top_df = (
        df.select(value)
        .where(all_not_null(value))
        .distinct()
        .orderBy(desc(value))
        .limit(n)
    )
    return top_df.agg(when(count("*") == n, F.min(value)).alias(value))


def lowest_ids(df: DataFrame, id_column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest ids. Ids must be unique.

    ``orderBy().limit(n)`` sends ``n`` full rows from every task to a single task, which does not
    scale to a large ``n``. This ranks only the ids and uses the ``n``-th as a filter cutoff.
    """
    if df.count() <= n:
        return df
    groups = OrderedGroups.of(df, [], [id_column])
    lowest_ids_df = groups.scan(df.select(id_column), place=row_number()).where(
        col("place") <= n
    )
    return df.where(col(id_column) <= overall(lowest_ids_df, F.max(id_column)))


def rank_descending(
    df: DataFrame, keys: Sequence[str], value: str, tiebreak: str
) -> DataFrame:
    """Rank the rows of each group by an integer ``value`` in descending order.

    Rows with a null value are dropped, and ties are numbered by ascending ``tiebreak``. Adds
    ``row_no``, ``rank``, ``dense_rank``, ``percent_rank``, ``cume_dist``, the adjacent rows'
    ``previous_value`` and ``next_value``, and the group's ``group_rows`` and ``group_total``.
    """
    df = df.where(all_not_null(value))
    current_value = col(value)
    ties = col("ties")
    tie_no = col("_tie_no")
    counts_df = count_values(df, keys, value).withColumn(
        "_reversed", bitwise_not(current_value)
    )
    value_ranks_df = OrderedGroups.by_magnitude(keys, ["_reversed"]).scan(
        counts_df,
        _at_least=running_sum(ties),
        _higher=lag(current_value),
        _lower=lead(current_value),
        dense_rank=row_number(),
        group_rows=group_sum(ties),
        group_total=group_sum(current_value.cast("decimal(19,0)") * ties),
    )
    join_keys = [*keys, value]
    hot_keys = find_hot_keys(df, join_keys, [tiebreak])
    numbered_df = OrderedGroups.around(hot_keys, join_keys, [tiebreak]).scan(
        df, _tie_no=row_number()
    )
    higher_count = col("_at_least") - ties
    return lookup_join(
        numbered_df,
        value_ranks_df,
        join_keys,
        spread_by=hot_keys and tiebreak,
        hot=hot_keys,
    ).select(
        *df.columns,
        (higher_count + tie_no).alias("row_no"),
        (higher_count + 1).alias("rank"),
        "dense_rank",
        (higher_count / greatest(col("group_rows") - 1, lit(1))).alias("percent_rank"),
        (col("_at_least") / col("group_rows")).alias("cume_dist"),
        when(tie_no > 1, current_value)
        .otherwise(col("_higher"))
        .alias("previous_value"),
        when(tie_no < ties, current_value).otherwise(col("_lower")).alias("next_value"),
        "group_rows",
        "group_total",
    )


def peer_statistics(
    df: DataFrame, keys: Sequence[str], value: str, tolerance: Decimal, id_column: str
) -> DataFrame:
    """Add statistics on each row's peers: other rows in its group within a relative ``tolerance``.

    ``value`` must be an integer column. Rows with a null value are dropped, and negative values
    have no peers. Adds ``peer_count``, ``peer_min``, ``peer_max`` and ``peer_mean``.

    A sweep line avoids a self-join: both bounds of every tolerance band are sorted together with
    the group's distinct values, and a band's totals are the difference between the running sums at
    its bounds.
    """
    df = df.where(all_not_null(value))
    current_value = col(value)
    counts_df = materialise(count_values(df.where(current_value >= 0), keys, value))
    bands_df = _aggregate_bands(
        _build_band_points(counts_df, keys, value, tolerance), keys, value
    )
    peer_count = col("_rows") - 1
    # A row is not its own peer: if it alone holds the min or max, use the next value in the band.
    is_unique = col("ties") == 1
    peer_min = when(
        is_unique & (col("_min") == current_value), col("_above")
    ).otherwise(col("_min"))
    peer_max = when(
        is_unique & (col("_max") == current_value), col("_below")
    ).otherwise(col("_max"))
    stats_df = bands_df.where(peer_count > 0).select(
        *keys,
        value,
        peer_count.alias("peer_count"),
        peer_min.alias("peer_min"),
        peer_max.alias("peer_max"),
        ((col("_total") - current_value).cast("double") / peer_count).alias(
            "peer_mean"
        ),
    )
    joined_df = lookup_join(df, stats_df, [*keys, value], spread_by=id_column)
    return joined_df.fillna({"peer_count": 0})


def _build_band_points(
    counts_df: DataFrame, keys: Sequence[str], value: str, tolerance: Decimal
) -> DataFrame:
    """Explode each distinct value into three points: lower bound, value and upper bound."""
    factors = {
        _LOWER_EDGE: 1 - tolerance,
        _VALUE: Decimal(1),
        _UPPER_EDGE: 1 + tolerance,
    }
    points = array(*(col(value) * lit(factor) for factor in factors.values()))
    return counts_df.select("*", posexplode(points).alias("_kind", "_point"))


def _aggregate_bands(
    points_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return the count, sum, min and max of the values in each band, including its centre value."""

    def value_at(point_type: int, name: str) -> Column:
        return when(col("_kind") == point_type, col(name))

    def band_total(running_column: str) -> Column:
        return F.max(value_at(_UPPER_EDGE, running_column)) - zeroifnull(
            F.max(value_at(_LOWER_EDGE, running_column))
        )

    ties = value_at(_VALUE, "ties")
    scanned_df = OrderedGroups.by_magnitude(keys, ["_point", "_kind"]).scan(
        points_df,
        _running_rows=running_sum(ties),
        _running_total=running_sum(col(value).cast("decimal(19,0)") * ties),
        _first=next_known(value_at(_VALUE, value)),
        _last=last_known(value_at(_VALUE, value)),
        _below=last_known(value_at(_VALUE, value), skip_own=True),
        _above=next_known(value_at(_VALUE, value), skip_own=True),
    )
    return scanned_df.groupBy(*keys, value, "ties").agg(
        *(F.max(value_at(_VALUE, name)).alias(name) for name in ("_below", "_above")),
        band_total("_running_rows").alias("_rows"),
        band_total("_running_total").alias("_total"),
        F.max(value_at(_LOWER_EDGE, "_first")).alias("_min"),
        F.max(value_at(_UPPER_EDGE, "_last")).alias("_max"),
    )
