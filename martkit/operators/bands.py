"""Band join: match each row to the rows of another table whose value is within a tolerance.

A naive join compares every pair of rows within a key. This module instead collapses tied values on
both sides and sorts each band's bounds together with the other table's distinct values (levels).
The value range is split into bins that tasks sweep independently. The number of rows in a band is
then the difference of two running counts, and the nearest values are adjacent in the sweep.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    col,
    collect_list,
    create_map,
    equal_null,
    explode,
    flatten,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from martkit.functions.columns import is_true, all_not_null
from martkit.operators.joins import lookup_join, union_all
from martkit.operators.ordered import (
    OrderedGroups,
    lead,
    last_known,
    next_known,
    lag,
    running_count,
    running_sum,
)
from martkit.operators.ranking import top_n_per_group
from martkit.plans.lineage import materialise
from martkit.plans.skew import find_hot_keys

# Sort order for sweep points with equal values, which makes both bounds of a band inclusive.
_LOWER_EDGE, _LEVEL, _CENTRE, _UPPER_EDGE = range(4)


def band_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    value_column: str,
    tolerance: Decimal,
    *,
    id_column: str,
    spread_by: str,
) -> DataFrame:
    """Summarise each row's peers: ``others`` with the same keys and a value within ``tolerance``.

    ``value_column`` holds integers and ``tolerance`` is a fraction of the row's value, applied
    exactly and with inclusive bounds. ``id_column`` must be unique in ``others``, and a match on
    the row's own id is excluded. Rows with null keys or null or negative values have no peers.
    ``spread_by`` is an id column of ``rows`` used to salt hot keys.

    Adds ``peer_count``, and the ``nearest_id`` and ``nearest_value`` of the closest peer. Ties are
    broken by the smallest id.
    """
    row_value = col(value_column)
    bounds = _get_band_bounds(value_column, tolerance)
    has_band = all_not_null(*keys) & (row_value >= 0)
    others = others.where(has_band).select(*keys, id_column, value_column)
    levels = _group_by_value(others, keys, value_column, id_column)
    lookups = {
        id_column: others.withColumnRenamed(value_column, "_own_value"),
        value_column: _sweep_bands(
            rows.where(has_band), levels, keys, value_column, bounds
        ),
    }
    joined = rows
    for column, lookup in lookups.items():
        hot_keys = find_hot_keys(rows, [*keys, column])
        joined = lookup_join(
            joined,
            lookup,
            [*keys, column],
            spread_by=hot_keys and spread_by,
            hot=hot_keys,
        )

    def is_peer(candidate: Column) -> Column:
        is_not_self = ~equal_null(candidate["id"], col(id_column))
        return is_not_self & candidate["value"].between(*bounds.values())

    def distance_sort_key(peer: Column) -> Column:
        return struct(F.abs(peer["value"] - row_value).alias("gap"), peer.alias("peer"))

    nearest = array_min(transform(F.filter("_candidates", is_peer), distance_sort_key))[
        "peer"
    ]
    self_match_count = is_true(col("_own_value").between(*bounds.values())).cast(
        "bigint"
    )
    return joined.select(
        *rows.columns,
        (zeroifnull("_in_band") - self_match_count).alias("peer_count"),
        nearest["id"].alias("nearest_id"),
        nearest["value"].alias("nearest_value"),
    )


def nearest_peers(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    value_column: str,
    tolerance: Decimal,
    *,
    count: int,
    id_column: str,
    spread_by: str,
) -> DataFrame:
    """Join each row to its ``count`` nearest peers, as defined in ``band_join``.

    Adds ``peer_id``, ``peer_value`` and ``place``, the 1-based rank by distance and then id. A row
    with fewer peers yields fewer results. One candidate list is built per distinct value in
    ``rows``, so the cost is quadratic in ``count`` but independent of the size of a band.
    """
    if count < 1:
        raise ValueError("at least one peer must be asked for")
    level_keys = [*keys, value_column]
    bounds = _get_band_bounds(value_column, tolerance)
    has_band = all_not_null(*keys) & (col(value_column) >= 0)
    rows = rows.where(has_band)
    others = others.where(has_band).select(*level_keys, id_column)
    # Keep one extra candidate, since one of them may be the row itself.
    num_candidates = count + 1
    distance = F.abs(col("peer_value") - col(value_column))
    sorted_candidates = sort_array(
        collect_list(struct(distance, "peer_id", "peer_value"))
    )
    candidates = (
        _find_neighbouring_values(
            rows, others, keys, value_column, id_column, num_candidates
        )
        .where(col("peer_value").between(*bounds.values()))
        .withColumn("peer_id", explode("_ids"))
        .groupBy(*level_keys)
        .agg(F.slice(sorted_candidates, 1, num_candidates).alias("_shortlist"))
    )
    peers = F.filter(
        "_shortlist", lambda peer: ~equal_null(peer["peer_id"], col(id_column))
    )
    return (
        lookup_join(rows, candidates, level_keys, "inner", spread_by=spread_by)
        .select(
            *rows.columns, posexplode(F.slice(peers, 1, count)).alias("_index", "_peer")
        )
        .withColumn("place", col("_index") + 1)
        .select(*rows.columns, "place", "_peer.peer_id", "_peer.peer_value")
    )


def _get_band_bounds(value_column: str, tolerance: Decimal) -> dict[int, Column]:
    if not 0 <= tolerance <= 1:
        raise ValueError("the tolerance must be from 0 to 1")
    row_value = col(value_column)
    return {
        _LOWER_EDGE: row_value * lit(1 - tolerance),
        _UPPER_EDGE: row_value * lit(1 + tolerance),
    }


def _find_neighbouring_values(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    value_column: str,
    id_column: str,
    k: int,
) -> DataFrame:
    """Pair each distinct value in ``rows`` with the ``k`` nearest of ``others`` on either side.

    Each ``peer_value`` comes with its ``k`` smallest ``_ids``. The distinct values in ``others``
    are ranked in ascending order, which turns the neighbour search into an equi-join on rank.
    """
    level_keys = [*keys, value_column]
    smallest_ids = top_n_per_group(others, level_keys, [id_column], k).groupBy(
        *level_keys
    )
    probe_values = (
        rows.select(*level_keys).distinct().withColumn("_is_asked", lit(True))
    )
    points = smallest_ids.agg(collect_list(id_column).alias("_ids")).join(
        probe_values, level_keys, "full"
    )
    points = materialise(points)
    is_level = isnotnull("_ids")
    rank = col("_number")
    groups = OrderedGroups.of(points, keys, [value_column])
    ranked = materialise(groups.scan(points, _number=running_count(is_level)))
    neighbour_ranks = explode(sequence(rank - k + 1, rank + k)).alias("_number")
    levels = (
        ranked.where(is_level)
        .drop("_is_asked")
        .withColumnRenamed(value_column, "peer_value")
    )
    probes = ranked.where("_is_asked").select(*level_keys, neighbour_ranks)
    return lookup_join(
        probes, levels, [*keys, "_number"], "inner", spread_by=value_column
    )


def _group_by_value(
    others: DataFrame, keys: Sequence[str], value_column: str, id_column: str
) -> DataFrame:
    """Collapse tied values into levels with ``_downward`` and ``_upward`` nearest-peer candidates.

    One candidate may be the row itself, so each list holds the level's two smallest ids and the
    smallest id of the next level in that direction.
    """
    level_keys = [*keys, value_column]
    candidate = struct(col(id_column).alias("id"), col(value_column).alias("value"))
    smallest_ids = top_n_per_group(others, level_keys, [id_column], 2).groupBy(
        *level_keys
    )
    smallest_ids = smallest_ids.agg(
        sort_array(collect_list(candidate)).alias("_firsts")
    )
    tie_counts = others.groupBy(*level_keys).agg(F.count("*").alias("_ties"))
    levels = materialise(smallest_ids.join(tie_counts, level_keys))
    first_candidate = col("_firsts")[0]
    groups = OrderedGroups.by_magnitude(keys, [value_column])
    return groups.scan(
        levels, _below=lag(first_candidate), _above=lead(first_candidate)
    ).select(
        *level_keys,
        "_ties",
        array_append("_firsts", col("_below")).alias("_downward"),
        array_append("_firsts", col("_above")).alias("_upward"),
    )


def _sweep_bands(
    rows: DataFrame,
    levels: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bounds: Mapping[int, Column],
) -> DataFrame:
    """Compute the ``_in_band`` count and nearest ``_candidates`` per distinct value in ``rows``."""
    points_by_kind = {**bounds, _CENTRE: col(value_column)}
    points = create_map(
        *(arg for kind, point in points_by_kind.items() for arg in (lit(kind), point))
    )
    probes = rows.select(*keys, value_column).distinct()
    probes = probes.select("*", explode(points).alias("_kind", "_point"))
    levels = levels.withColumns({"_kind": lit(_LEVEL), "_point": col(value_column)})
    scanned = OrderedGroups.by_magnitude(keys, ["_point", "_kind"]).scan(
        materialise(union_all([probes, levels])),
        _passed=running_sum("_ties"),
        _lower=last_known("_downward"),
        _higher=next_known("_upward"),
    )

    def value_at(kind: int, column: Column) -> Column:
        return F.max(when(col("_kind") == kind, column))

    cumulative_count = zeroifnull("_passed")
    in_band_count = value_at(_UPPER_EDGE, cumulative_count) - value_at(
        _LOWER_EDGE, cumulative_count
    )
    candidates = value_at(_CENTRE, flatten(array_compact(array("_lower", "_higher"))))
    bands = scanned.where(col("_kind") != _LEVEL).groupBy(*keys, value_column)
    return bands.agg(in_band_count.alias("_in_band"), candidates.alias("_candidates"))
