"""Hierarchies, reachability and co-occurrence.

Each iteration is materialised to shared storage, which truncates lineage and limits recomputation
after an executor failure to one step.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    sort_array,
    when,
)

from martkit.functions.columns import all_not_null
from martkit.operators.joins import (
    union_with_label,
    lookup_join,
    salted_join,
    hint_shuffle_join,
)
from martkit.plans.lineage import materialise, materialise_and_measure
from martkit.plans.skew import find_hot_keys

# Materialise the visited set at this interval of BFS levels to keep query plans small.
LEVELS_PER_MERGE = 12
_TILE_BITS = 8

# Combines the value of an upper path segment with that of the segment directly below it.
Combiner = Callable[[Column, Column], Column]


def walk_hierarchy(
    rows: DataFrame, node: str, parent: str, label: str | None = None
) -> DataFrame:
    """Resolve the ancestor path of each unique ``node``, to any depth.

    ``status`` is 'rooted' if the path ends at a node with no parent, 'orphan' if it ends at a
    missing node, and 'cycle' if it never ends. For rooted nodes, ``path`` lists the nodes (or
    their ``label`` values) from the root down; otherwise it is null.
    """
    return fold_hierarchy(rows, node, parent, array(label or node), concat, "path")


def fold_hierarchy(
    rows: DataFrame, node: str, parent: str, value: Column, combine: Combiner, name: str
) -> DataFrame:
    """Aggregate ``value`` along the path from the root to each node, into the column ``name``.

    ``combine`` must be associative, such as a sum, minimum or concatenation. The result is null
    unless the node's ``status`` (see ``walk_hierarchy``) is 'rooted'.

    Uses pointer jumping: each pass extends a node's path by that of its current ancestor, doubling
    the distance covered. A hierarchy of depth d therefore takes about log2(d) passes.
    """
    initial_paths = rows.select(
        col(node).alias("node"),
        col(parent).alias("ancestor"),
        value.alias("folded"),
        when(isnull(parent), "rooted").alias("status"),
    )
    count_expr = count_if(isnull("status"))
    paths, unresolved_count = materialise_and_measure(initial_paths, count_expr)
    while unresolved_count:
        extended, remaining_count = materialise_and_measure(
            _jump_pointers(paths, unresolved_count, combine), count_expr
        )
        paths = paths.where("status IS NOT NULL").unionByName(extended)
        # Each pass resolves at least one node of any acyclic path, so no progress means only cycles remain.
        unresolved_count = remaining_count if remaining_count < unresolved_count else 0
    return paths.select(
        col("node").alias(node),
        coalesce("status", lit("cycle")).alias("status"),
        when(col("status") == "rooted", col("folded")).alias(name),
    )


def _jump_pointers(
    paths: DataFrame, unresolved_count: int, combine: Combiner
) -> DataFrame:
    """Extend each unresolved path with the path of its current ancestor."""
    ancestors = paths.selectExpr(
        "node AS ancestor", "struct(ancestor, folded, status) AS above"
    )
    # Skew grows with each pass as more paths converge on fewer ancestors.
    unresolved = paths.where("status IS NULL")
    hot_keys = find_hot_keys(unresolved, ["ancestor"], row_count=unresolved_count)
    return salted_join(
        unresolved, hint_shuffle_join(ancestors), ["ancestor"], hot_keys, "node", "left"
    ).select(
        "node",
        "above.ancestor",
        combine(col("above.folded"), col("folded")).alias("folded"),
        expr("if(above IS NULL, 'orphan', above.status) AS status"),
    )


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    sources = frontier.select(*graph_keys, col("node").alias("source"))
    outgoing_edges = edges.join(sources, [*graph_keys, "source"], "left_semi")
    return outgoing_edges.select(*graph_keys, col("target").alias("node")).distinct()


def shortest_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the seeds and its shortest ``distance``, using BFS.

    ``edges`` has ``source`` and ``target``, and ``seeds`` has ``node``. Any other seed columns
    must also exist in ``edges``; they identify separate graphs that are searched together.
    """
    graph_keys = [name for name in seeds.columns if name != "node"]
    edges = materialise(edges.where(all_not_null("source", "target")).distinct())
    frontier = visited = seeds.distinct().withColumn("distance", lit(0))
    for distance in count(1):
        new_nodes = _expand_frontier(frontier, edges, graph_keys).join(
            visited, [*graph_keys, "node"], "left_anti"
        )
        new_nodes = new_nodes.withColumn("distance", lit(distance))
        frontier, frontier_size = materialise_and_measure(new_nodes, F.count("*"))
        if not frontier_size:
            break
        visited = visited.unionByName(frontier)
        if distance % LEVELS_PER_MERGE == 0:
            visited = materialise(visited)
    return visited


def walk_levels(edges: DataFrame, seeds: DataFrame, depth: int) -> DataFrame:
    """Return the distinct nodes at each ``level`` from 1 (the seeds) to ``depth``.

    Unlike in ``shortest_distances``, a node appears at every level at which it can be reached.
    """
    edges = materialise(edges.where(all_not_null("source", "target")).distinct())
    levels = {1: materialise(seeds.distinct())}
    for level in range(2, depth + 1):
        levels[level] = _expand_frontier(levels[level - 1], edges, [])
    return union_with_label("level", levels)


def co_occurrence(links: DataFrame, entity: str, item: str) -> DataFrame:
    """Count the entities shared by each pair of integer item ids.

    Returns ``item_a`` < ``item_b``, the ``shared`` count, and the items' ``total_a`` and ``total_b``.

    Each entity's items are packed into tiles of at most 256 consecutive ids, and identical tiles
    are counted before being exploded. Item pairs are aggregated map-side, so only their totals
    are shuffled, and an entity with very many items is distributed across tasks by tile pair.
    """
    packed = links.groupBy(entity, shiftright(item, _TILE_BITS).alias("tile")).agg(
        sort_array(collect_set(item)).alias("items")
    )
    tiles, first_tile = materialise_and_measure(packed, F.min("tile"))
    distinct_tiles = tiles.groupBy("items").count()
    within_tiles = distinct_tiles.selectExpr(
        "*", "posexplode(items) AS (at, item_a)"
    ).selectExpr("count", "item_a", "slice(items, at + 2, size(items)) AS partners")
    later_tiles = tiles.where(col("tile") > first_tile).toDF(
        entity, "later_tile", "partners"
    )
    across_tiles = (
        tiles.join(later_tiles, entity)
        .where("tile < later_tile")
        .groupBy("items", "partners")
        .count()
        .selectExpr("count", "explode(items) AS item_a", "partners")
    )
    pairs = (
        within_tiles.unionByName(across_tiles)
        .withColumn("item_b", explode("partners"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("shared"))
    )
    totals = (
        distinct_tiles.withColumn("item", explode("items")).groupBy("item").sum("count")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, totals.toDF(f"item_{side}", f"total_{side}"), [f"item_{side}"]
        )
    return pairs
