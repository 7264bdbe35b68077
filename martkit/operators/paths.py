"""Shortest paths and shortest cycles in a directed graph stored as an edge list.

Edges have ``source`` and ``target`` columns. Edges with a null endpoint are ignored, and duplicate
edges count once.

Breadth-first search takes one Spark job per edge of the longest path. However, most nodes in a deep
graph have a single incoming edge, so they lie at a fixed distance from an upstream junction. These
chains are contracted by pointer doubling, and the search runs only between junctions.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, lit, struct, when

from martkit.operators.cycles import join_node_attribute
from martkit.operators.graph import LEVELS_PER_MERGE, fold_hierarchy, walk_hierarchy
from martkit.operators.joins import salted_join, hint_shuffle_join, union_all
from martkit.plans.lineage import materialise, materialise_and_measure
from martkit.plans.skew import find_hot_keys


def shortest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the seeds, with its ``distance`` and shortest ``path``.

    A path runs from a seed to the node. Ties are broken at each node by choosing the smallest
    predecessor that is one step closer to a seed. The search tracks only distances; paths are
    reconstructed afterwards by pointer doubling.
    """
    links = edges.select("source", "target").where("source != target").distinct()
    links, edge_count = materialise_and_measure(links, F.count("*"))
    distances = _compute_distances(
        links.withColumn("length", lit(1)), edge_count, seeds
    )
    predecessors = (
        join_node_attribute(links, distances, "distance", edge_count)
        .where("source_distance + 1 = target_distance")
        .groupBy(col("target").alias("node"))
        .agg(F.min("source").alias("parent"))
    )
    tree = union_all([predecessors, distances.where("distance = 0").select("node")])
    return walk_hierarchy(tree, "node", "parent").selectExpr(
        "node", "size(path) - 1 AS distance", "path"
    )


def weighted_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum weighted ``distance`` from any seed.

    Edges have an integer ``length``. Edges with a null length are ignored, and only the shortest of
    any parallel edges is used. Lengths may be negative, but the search terminates only if there are
    no negative cycles.
    """
    valid_edges = edges.where("source != target AND length IS NOT NULL")
    links = valid_edges.groupBy("source", "target").agg(F.min("length").alias("length"))
    return _compute_distances(*materialise_and_measure(links, F.count("*")), seeds)


def filter_cycle_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Keep edges on a cycle and add their ``component`` from ``strongly_connected_components``."""
    return (
        join_node_attribute(edges, components, "component")
        .where("source_component = target_component")
        .select(*edges.columns, col("source_component").alias("component"))
    )


def shortest_cycles(cycle_edges: DataFrame) -> DataFrame:
    """Return a shortest ``cycle`` through the smallest node of each ``component``.

    ``cycle_edges`` is the output of ``filter_cycle_edges``. The cycle starts and ends at the
    smallest node. It follows the shortest path to the nearest node with an edge back to the start,
    breaking ties by the smallest node id.
    """
    paths = shortest_paths(cycle_edges, cycle_edges.selectExpr("component AS node"))
    closing_edges = cycle_edges.where("target = component").selectExpr(
        "source AS node", "component"
    )
    shortest_path = F.min(struct("distance", "node", "path"))["path"]
    return (
        paths.join(closing_edges.distinct(), "node")
        .groupBy("component")
        .agg(array_append(shortest_path, col("component")).alias("cycle"))
    )


def _compute_distances(links: DataFrame, size: int, seeds: DataFrame) -> DataFrame:
    seeds = seeds.select("node").dropna().distinct()
    chains = materialise(_contract_chains(links, seeds))
    junction_edges = (
        join_node_attribute(links, chains, "place", size)
        .where("target_place.offset = 0")
        .groupBy("source_place.junction", "target")
        .agg(expr("min(source_place.offset + length) AS length"))
    )
    distances = _relax_distances(
        materialise(junction_edges), size, seeds.toDF("junction")
    )
    node_offsets = chains.select("node", "place.*")
    hot_keys = find_hot_keys(node_offsets, ["junction"], row_count=size)
    joined_df = salted_join(
        node_offsets, hint_shuffle_join(distances), ["junction"], hot_keys, "node"
    )
    return materialise(joined_df.selectExpr("node", "distance + offset AS distance"))


def _contract_chains(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each node's ``place``: the ``junction`` heading its chain and its ``offset`` from it.

    Junctions are the seeds and all nodes with an in-degree other than 1. Every path to a node
    passes through its junction. A cycle without a junction is unreachable and is dropped.
    """

    def add_offsets(ancestor: Column, descendant: Column) -> Column:
        return ancestor.withField("offset", ancestor["offset"] + descendant["offset"])

    endpoints = links.selectExpr("stack(2, target, source, length, source, NULL, NULL)")
    is_chain_node = (F.count("parent") == 1) & (F.count("is_seed") == 0)
    forest = (
        union_all(
            [
                endpoints.toDF("node", "parent", "length"),
                seeds.withColumn("is_seed", lit(True)),
            ]
        )
        .groupBy("node")
        .agg(
            *(
                when(is_chain_node, F.min(name)).alias(name)
                for name in ("parent", "length")
            )
        )
    )
    initial_offset = expr("struct(node AS junction, coalesce(length, 0L) AS offset)")
    node_offsets = fold_hierarchy(
        forest, "node", "parent", initial_offset, add_offsets, "place"
    )
    return node_offsets.where("status = 'rooted'").drop("status")


def _relax_distances(edges: DataFrame, size: int, seeds: DataFrame) -> DataFrame:
    """Compute the minimum ``distance`` to each ``junction`` by Bellman-Ford relaxation.

    Each iteration expands only the junctions whose distance improved in the previous one.
    """

    def keep_min_distance(df: DataFrame) -> DataFrame:
        return df.groupBy("junction").agg(F.min("distance").alias("distance"))

    hot_keys = find_hot_keys(edges, ["junction"], row_count=size)
    frontier = distances = seeds.selectExpr("junction", "0L AS distance")
    is_not_shorter = expr("junction = known AND distance >= known_distance")
    for iteration in count(1):
        frontier_edges = salted_join(
            edges, hint_shuffle_join(frontier), ["junction"], hot_keys, "target"
        )
        candidates = keep_min_distance(
            frontier_edges.selectExpr(
                "target AS junction", "distance + length AS distance"
            )
        )
        known_distances = hint_shuffle_join(distances.toDF("known", "known_distance"))
        improved = candidates.join(known_distances, is_not_shorter, "left_anti")
        frontier, improved_count = materialise_and_measure(improved, F.count("*"))
        if not improved_count:
            break
        distances = distances.union(frontier)
        if iteration % LEVELS_PER_MERGE == 0:
            distances = materialise(keep_min_distance(distances))
    return keep_min_distance(distances)
