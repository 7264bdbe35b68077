"""Cycle detection in a directed graph stored as an edge list.

Edges have ``source`` and ``target``. Duplicate edges and those with a null endpoint are ignored.
Every step is an aggregation or join that is materialised to shared storage. The graph is never
collected to the driver, and there is no limit on node degree.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, expr, lit, struct, xxhash64

from martkit.functions.columns import all_not_null
from martkit.operators.joins import (
    lookup_join,
    salted_join,
    hint_shuffle_join,
    union_all,
)
from martkit.plans.lineage import materialise, materialise_and_measure
from martkit.plans.skew import find_hot_keys

# Keep trimming while each pass removes at least this fraction of the edges. Fully trimming a long
# chain would take one pass per node, whereas colouring splits it much faster.
_MIN_TRIM_FRACTION = 0.25
_NODE_KEYS = ["forward", "node"]


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with its ``component`` identified by the smallest node in it.

    A component is a set of mutually reachable nodes. A node with only a self-loop forms its own.

    Each iteration trims edges that have no predecessor or successor, then assigns each node two
    colours: the first node, in random order, that reaches it, and the first that it reaches. If
    the colours match, the node is in that first node's component. Edges between differently
    coloured nodes cannot be on a cycle, so removing them splits the graph into subgraphs that are
    processed in parallel.
    """
    links = (
        edges.select("source", "target")
        .where(all_not_null("source", "target"))
        .distinct()
    )
    links, edge_count = materialise_and_measure(
        links, count_if(expr("source != target"))
    )
    components = [links.where("source = target").toDF("node", "component")]
    links = links.where("source != target")
    for seed in count():
        links, edge_count = _trim_edges(links, edge_count)
        if not edge_count:
            break
        colours = materialise(_propagate_colours(links, edge_count, seed))
        components.append(
            _label_components(colours.where("reached_by = reaches"), edge_count)
        )
        unresolved_edges = _filter_unresolved_edges(links, colours, edge_count)
        links, edge_count = materialise_and_measure(unresolved_edges, F.count("*"))
    return materialise(
        union_all(components).groupBy("node").agg(F.min("component").alias("component"))
    )


def _trim_edges(links: DataFrame, size: int) -> tuple[DataFrame, int]:
    while size:
        nodes_with_incoming = links.select(col("target").alias("source")).distinct()
        nodes_with_outgoing = links.select(col("source").alias("target")).distinct()
        trimmed = lookup_join(
            links, hint_shuffle_join(nodes_with_incoming), ["source"], "left_semi"
        )
        trimmed = lookup_join(
            trimmed, hint_shuffle_join(nodes_with_outgoing), ["target"], "left_semi"
        )
        previous_size, (links, size) = size, materialise_and_measure(
            trimmed, F.count("*")
        )
        if previous_size - size < _MIN_TRIM_FRACTION * previous_size:
            break
    return links, size


def _propagate_colours(links: DataFrame, size: int, seed: int) -> DataFrame:
    """Label each node with the first node, in hash order, that it is ``reached_by`` and ``reaches``.

    In each pass, a node takes the minimum of its own colour, its neighbours' colours and the colour
    of the node its colour refers to. This pointer jumping lets a simple chain or cycle of n nodes
    converge in O(log n) passes. The worst case, such as a colour entering a long cycle midway,
    takes one pass per edge of a path.
    """
    bidirectional_expr = (
        "stack(2, true, source, target, false, target, source) AS (forward, node, heir)"
    )
    bidirectional_edges = links.selectExpr(bidirectional_expr)
    hot_nodes = find_hot_keys(bidirectional_edges, _NODE_KEYS, row_count=2 * size)
    initial_colour = struct(xxhash64("node", lit(seed)).alias("place"), "node")
    messages = bidirectional_edges.selectExpr(
        "forward", "stack(3, node, node, heir, heir, node, heir)"
    )
    messages = messages.toDF(*_NODE_KEYS, "heir").select(
        "forward", "heir", initial_colour.alias("colour")
    )
    messages = messages.withColumn(
        "earlier", lit(None).cast(messages.schema["colour"].dataType)
    )
    while True:
        min_colours = messages.groupBy("forward", col("heir").alias("node")).agg(
            F.min("colour").alias("colour"),
            (~equal_null(F.min("colour"), F.min("earlier"))).alias("is_new"),
        )
        colours, changed_count = materialise_and_measure(
            min_colours, count_if("is_new")
        )
        if not changed_count:
            break
        pointers = colours.selectExpr("forward", "colour.node AS node", "node AS heir")
        hot_colours = find_hot_keys(pointers, _NODE_KEYS, row_count=2 * size)
        messages = union_all(
            [
                colours.selectExpr(
                    "forward", "node AS heir", "colour", "colour AS earlier"
                ),
                salted_join(
                    bidirectional_edges,
                    hint_shuffle_join(colours.where("is_new")),
                    _NODE_KEYS,
                    hot_nodes,
                    "heir",
                ),
                salted_join(
                    pointers,
                    hint_shuffle_join(colours),
                    _NODE_KEYS,
                    hot_colours,
                    "heir",
                ),
            ]
        ).drop("node", "is_new")
    return colours.groupBy("node").agg(
        expr("min(colour.node) FILTER (WHERE forward) AS reached_by"),
        expr("min(colour.node) FILTER (WHERE NOT forward) AS reaches"),
    )


def _label_components(members: DataFrame, size: int) -> DataFrame:
    components = members.groupBy("reaches").agg(F.min("node"), F.count("*"))
    components = components.toDF("reaches", "component", "nodes").where("nodes > 1")
    hot_keys = find_hot_keys(members, ["reaches"], row_count=size)
    labelled = salted_join(
        members, hint_shuffle_join(components), ["reaches"], hot_keys, "node"
    )
    return labelled.select("node", "component")


def _filter_unresolved_edges(
    links: DataFrame, colours: DataFrame, size: int
) -> DataFrame:
    """Keep edges whose endpoints have the same colours and are not yet assigned to a component."""
    unresolved_nodes = colours.where("reached_by != reaches")
    unresolved_nodes = unresolved_nodes.selectExpr(
        "node", "struct(reached_by, reaches) AS colours"
    )
    coloured_edges = join_node_attribute(links, unresolved_nodes, "colours", size)
    return coloured_edges.where("source_colours = target_colours").select(
        "source", "target"
    )


def join_node_attribute(
    edges: DataFrame, nodes: DataFrame, column: str, edge_count: int | None = None
) -> DataFrame:
    """Add ``column`` for both endpoints of each edge, as ``source_<column>`` and ``target_<column>``.

    ``nodes`` must have one row per ``node``. Edges with an endpoint missing from it are dropped.
    """
    joined = edges
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        attributes = nodes.select("node", column).toDF(endpoint, f"{endpoint}_{column}")
        hot_keys = find_hot_keys(edges, [endpoint], row_count=edge_count)
        joined = salted_join(
            joined, hint_shuffle_join(attributes), [endpoint], hot_keys, other_endpoint
        )
    return joined
