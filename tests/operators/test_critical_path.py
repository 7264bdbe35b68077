import random
from collections import Counter
from functools import cache

from pyspark.sql import DataFrameWriter

from martkit.operators.critical_path import critical_path
from martkit.operators.paths import weighted_distances
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from martkit.sources.schemas import create_literal_df
from tests.operators.test_cycles import tarjan
from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows


def relax_until_stable(edges, seeds):
    distances, edges = dict.fromkeys(seeds, 0), [
        edge for edge in edges if None not in edge
    ]
    while updates := {
        target: distances[source] + length
        for source, target, length in edges
        if source in distances
        and distances[source] + length < distances.get(target, 2**63)
    }:
        distances |= updates
    return distances.items()


def compute_schedule_recursively(durations, edges):
    edges = [edge for edge in edges if set(edge) <= set(durations)]
    components = {node: node for node in durations} | dict(tarjan(edges))
    component_durations = Counter()
    for node, duration in durations.items():
        component_durations[components[node]] += duration
    dag_edges = {
        (components[a], components[b])
        for a, b in edges
        if components[a] != components[b]
    }

    @cache
    def earliest_start(node):
        return max(
            (
                earliest_start(a) + component_durations[a]
                for a, b in dag_edges
                if b == node
            ),
            default=0,
        )

    makespan = max(
        earliest_start(node) + component_durations[node] for node in component_durations
    )

    @cache
    def latest_start(node):
        return (
            min((latest_start(b) for a, b in dag_edges if a == node), default=makespan)
            - component_durations[node]
        )

    for node, component in components.items():
        blockers = [
            a
            for a, b in dag_edges
            if b == component
            and earliest_start(a) + component_durations[a] == earliest_start(component)
        ]
        slack = latest_start(component) - earliest_start(component)
        yield node, component, component_durations[component], earliest_start(
            component
        ), slack, min(blockers, default=None)


def test_weighted_distances_minimise_total_length_not_hop_count(spark):
    rng = random.Random(3)
    edges = [
        (offset + rng.randrange(6), offset + rng.randrange(6), rng.randrange(9))
        for offset in range(100, 400, 10)
        for _ in range(10)
    ]
    detour_edges = [
        (0, 4, 10),
        (0, 1, 7),
        (0, 1, 3),
        (1, 2, -1),
        (2, 3, 0),
        (3, 4, 4),
        (4, 5, 2**40),
    ]
    hub_edges = [(5, spoke, spoke) for spoke in range(1000, 1150)]
    edges += [*detour_edges, *hub_edges, (0, 6, None), (None, 7, 1)]
    seeds = [0, -1, *range(100, 400, 10)]
    edges_df = create_literal_df(spark, edges, "source int, target int, length bigint")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        distances_df = weighted_distances(
            edges_df, create_literal_df(spark, zip([*seeds, 0, None]), "node int")
        )
    assert_same_rows(distances_df, relax_until_stable(edges, seeds))
    assert (5, 2**40 + 6) in to_sorted_rows(distances_df)


def test_start_times_and_slack_match_recursive_reference(spark):
    rng = random.Random(4)
    durations = {node: rng.randrange(4) for node in range(100, 400)}
    edges = [
        (offset + rng.randrange(7), offset + rng.randrange(7))
        for offset in range(100, 400, 10)
        for _ in range(8)
    ]
    # Tasks 2 and 3 form a cycle whose total duration exceeds that of task 4. Task 9 does not exist.
    durations |= {1: 10, 2: 20, 3: 30, 4: 45, 5: 0}
    edges += [
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 2),
        (1, 4),
        (3, 5),
        (4, 5),
        (5, 9),
        (9, 1),
        (None, 1),
    ]
    malformed_tasks = [(1, 5), (6, None), (7, -3), (None, 1000)]
    schedule = critical_path(
        create_literal_df(
            spark, [*durations.items(), *malformed_tasks], "node int, duration int"
        ),
        create_literal_df(spark, edges, "source int, target int"),
    )
    schedule = to_sorted_rows(schedule)
    assert_same_rows(
        schedule, compute_schedule_recursively(durations | {6: 0, 7: 0}, edges)
    )
    assert {(3, 2, 50, 10, 0, 1), (4, 4, 45, 10, 5, 1), (5, 5, 0, 60, 0, 2)} <= set(
        schedule
    )


def test_critical_path_never_broadcasts_graph_data(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    tasks_df = spark.range(4).selectExpr("id AS node", "1 AS duration")
    edges_df = create_literal_df(
        spark, [(0, 1), (1, 2), (2, 1), (2, 3), (0, 3)], "source long, target long"
    )
    schedule_df = critical_path(tasks_df, edges_df)
    assert_same_rows(
        schedule_df.select("node", "earliest_start"), [(0, 0), (1, 1), (2, 1), (3, 3)]
    )
    assert plans and not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(schedule_df)]
    )
