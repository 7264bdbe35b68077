"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from martkit.operators.joins import broadcast_if_small, lookup_join
from martkit.plans.lineage import materialise, materialise_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list of ``left`` and ``right`` columns.

    Each round maps every node to the minimum of itself and its neighbours under a random ordering,
    then relabels the edges. The edge count never grows, and the expected number of rounds is
    logarithmic for any graph. Mappings are computed by aggregation, so node degree is not limited.
    """
    mappings = []
    edges, edge_count = materialise_and_measure(
        edges.select("left", "right"), count("*")
    )
    while edge_count:
        # Reuse each ordering for two rounds, the number needed to contract a star graph.
        min_key = least(
            *(
                _node_sort_key(side, seed=len(mappings) // 2)
                for side in ("left", "right")
            )
        )
        endpoints = edges.select(
            explode(array("left", "right")).alias("node"), min_key.alias("first")
        )
        mapping = materialise(
            endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))
        )
        mappings.append(mapping)
        lookup = broadcast_if_small(mapping)
        contracted = _remap_nodes(
            _remap_nodes(edges, "left", lookup), "right", lookup
        ).where("left != right")
        edges, edge_count = materialise_and_measure(contracted, count("*"))
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _remap_nodes(mapping, "component", labels)
    return materialise(labels)


def _node_sort_key(column: str, seed: int) -> Column:
    return struct(xxhash64(column, lit(seed)).alias("place"), col(column).alias("node"))


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "target"), [column])
    return joined.withColumn(column, coalesce("target", column)).drop("target")
