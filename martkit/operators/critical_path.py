"""The critical path method (Kelley and Walker, 1959) over tables of tasks and their dependencies.

Strongly connected components are first condensed to single nodes, producing a DAG. Longest paths
in the DAG are computed as shortest paths over negated durations. A forward pass gives the work that
must precede each node, and a backward pass gives the work that must follow it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from martkit.operators.cycles import strongly_connected_components, join_node_attribute
from martkit.operators.joins import lookup_join, overall, hint_shuffle_join
from martkit.operators.paths import weighted_distances
from martkit.plans.lineage import materialise
from martkit.session import run_concurrently


def critical_path(tasks: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each task's earliest start and slack (how long it can slip without delaying the end).

    ``tasks`` has ``node`` and an integer ``duration``. Null or negative durations count as 0, and
    duplicate nodes use their maximum duration. An edge's ``target`` depends on its ``source``; edges
    that reference an unknown task are ignored. Mutually dependent tasks run sequentially and form
    one ``component``, identified by its smallest node. Every other task is its own component.

    Returns each ``node`` with its component's ``duration``, ``earliest_start`` and ``slack``, plus
    ``waits_for``: the predecessor component that finishes last, if any (the smallest on a tie).
    Components with zero slack form the critical paths.
    """
    max_duration = greatest(F.max("duration"), lit(0)).cast("bigint").alias("duration")
    tasks = materialise(tasks.dropna(subset="node").groupBy("node").agg(max_duration))
    edges = join_node_attribute(edges.select("source", "target"), tasks, "duration")
    edges = materialise(edges.select("source", "target").distinct())
    members = tasks.join(
        hint_shuffle_join(strongly_connected_components(edges)), "node", "left"
    )
    members = materialise(
        members.withColumn("component", coalesce("component", "node"))
    )
    components = members.groupBy(col("component").alias("node"))
    components = materialise(components.agg(F.sum("duration").alias("duration")))
    dag_edges = join_node_attribute(edges, members, "component").select(
        "source_component", "target_component"
    )
    dag_edges = materialise(
        dag_edges.toDF("source", "target").where("source != target").distinct()
    )
    schedule = _compute_schedule(components, dag_edges).withColumnRenamed(
        "node", "component"
    )
    return lookup_join(
        members.drop("duration"),
        hint_shuffle_join(schedule),
        ["component"],
        spread_by="node",
    )


def _compute_schedule(nodes: DataFrame, links: DataFrame) -> DataFrame:
    reversed_links = links.selectExpr("target AS source", "source AS target")
    searches = (
        partial(_compute_longest_paths, nodes, edges)
        for edges in (links, reversed_links)
    )
    work_before, work_after = run_concurrently(nodes.sparkSession, *searches)
    spans = materialise(
        nodes.join(hint_shuffle_join(work_before.toDF("node", "start")), "node")
        .join(hint_shuffle_join(work_after.toDF("node", "rest")), "node")
        .selectExpr(
            "node",
            "duration",
            "rest",
            "struct(start, start + duration AS stop) AS span",
        )
    )
    predecessors = (
        join_node_attribute(links, spans, "span")
        .where("source_span.stop = target_span.start")
        .groupBy(col("target").alias("node"))
        .agg(F.min("source").alias("waits_for"))
    )
    earliest_start = col("span.start").alias("earliest_start")
    slack = (overall(spans, F.max("span.stop")) - expr("span.stop + rest")).alias(
        "slack"
    )
    schedule = spans.join(hint_shuffle_join(predecessors), "node", "left")
    return schedule.select("node", "duration", earliest_start, slack, "waits_for")


def _compute_longest_paths(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the total duration of the longest path leading to each node, excluding the node itself."""
    target_nodes = links.select(col("target").alias("node")).distinct()
    negated_edges = join_node_attribute(links, nodes, "duration").withColumn(
        "length", -col("source_duration")
    )
    distances = weighted_distances(
        negated_edges, nodes.join(hint_shuffle_join(target_nodes), "node", "left_anti")
    )
    return distances.selectExpr("node", "-distance AS work")
