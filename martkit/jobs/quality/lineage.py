"""Cycle detection and path analysis for the warehouse's full lineage graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, expr, struct

from martkit.operators.critical_path import critical_path
from martkit.operators.cycles import strongly_connected_components, join_node_attribute
from martkit.operators.joins import lookup_join, union_all
from martkit.operators.paths import shortest_cycles, shortest_paths, filter_cycle_edges
from martkit.plans.lineage import materialise
from martkit.sources.warehouse import read_table

# Step durations that exceed one year or are not a number are treated as invalid.
MAX_STEP_SECONDS = 365 * 24 * 3600


def lineage_cycles_and_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular dependencies between assets and trace each asset back to a root.

    Assets are grouped into strongly connected components, each identified by its minimum asset
    name; an asset outside any cycle is its own component. Roots are the members of components with
    no incoming edges. Each asset gets a shortest path from a root, with ties broken by the minimum
    source name.
    """
    raw_edges = materialise(
        _read_lineage_edges(spark, data_dir).select("source", "target").distinct()
    )
    assets = (
        raw_edges.selectExpr("explode(array(source, target)) AS node")
        .dropna()
        .distinct()
    )
    edges = raw_edges.dropna()
    asset_components = materialise(
        assets.join(strongly_connected_components(edges), "node", "left").selectExpr(
            "node",
            "coalesce(component, node) AS cycle_group",
            "component IS NOT NULL AS on_cycle",
        )
    )
    incoming_edges = (
        join_node_attribute(edges, asset_components, "cycle_group")
        .where("source_cycle_group != target_cycle_group")
        .selectExpr("target_cycle_group AS cycle_group", "true AS is_entry")
    )
    component_stats = (
        asset_components.selectExpr("cycle_group", "false AS is_entry")
        .union(incoming_edges)
        .groupBy("cycle_group")
        .agg(
            expr("count_if(NOT is_entry) AS group_size"),
            bool_or("is_entry").alias("is_fed"),
        )
    )
    enriched_assets = materialise(
        lookup_join(
            asset_components, component_stats, ["cycle_group"], spread_by="node"
        )
    )
    return enriched_assets.join(
        shortest_paths(edges, enriched_assets.where("NOT is_fed")), "node"
    ).selectExpr(
        "node AS asset", "cycle_group", "group_size", "on_cycle", "distance", "path"
    )


def lineage_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an example cycle and the weakest edge for each circular dependency.

    The example is a shortest cycle through the component's minimum asset name. The weakest edge is
    the one in the component produced by the fewest steps, with ties broken by source, then target.
    """
    edges = _read_lineage_edges(spark, data_dir).dropna(subset=["source", "target"])
    edges = edges.groupBy("source", "target").agg(
        count_distinct("ledger_id").alias("steps")
    )
    edges = materialise(edges)
    cycle_edges = materialise(
        filter_cycle_edges(edges, strongly_connected_components(edges))
    )
    component_stats = cycle_edges.groupBy("component").agg(
        count_distinct("source").alias("group_size"),
        count("*").alias("link_count"),
        F.min(struct("steps", "source", "target")).alias("weakest"),
    )
    return component_stats.join(shortest_cycles(cycle_edges), "component").selectExpr(
        *("component AS cycle_group", "group_size", "link_count"),
        *("size(cycle) - 1 AS loop_length", "array_join(cycle, ' -> ') AS loop"),
        *(
            f"weakest.{name} AS weakest_{name}"
            for name in ("source", "target", "steps")
        ),
    )


def lineage_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's earliest start time in a full rebuild and flag the critical path.

    An asset's duration is that of its slowest successful step, rounded up to whole seconds, or zero
    if it has none. An asset starts once all its sources have finished. Assets in a circular
    dependency are rebuilt sequentially as one component and share its timings. ``slack_seconds`` is
    how long a component can overrun without delaying completion, so only speeding up components
    with zero slack shortens the rebuild.
    """
    has_valid_duration = (
        f"run_status = 'success' AND compute_seconds BETWEEN 0 AND {MAX_STEP_SECONDS}"
    )
    step_durations = read_table(spark, data_dir, "cost_ledger").selectExpr(
        "target_asset AS node",
        f"if({has_valid_duration}, ceil(compute_seconds), 0) AS duration",
    )
    edges = materialise(
        _read_lineage_edges(spark, data_dir).select("source", "target").distinct()
    )
    assets = union_all([step_durations, edges.selectExpr("source AS node")])
    return critical_path(assets, edges).selectExpr(
        *("node AS asset", "component AS cycle_group", "duration AS group_seconds"),
        *("earliest_start AS start_seconds", "slack AS slack_seconds"),
        *("slack = 0 AS is_critical", "waits_for"),
    )


def _read_lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_ledger").selectExpr(
        "ledger_id", "explode_outer(source_assets) AS source", "target_asset AS target"
    )
