import random
from collections import defaultdict
from itertools import count

import pytest

from martkit.operators import cycles, graph, paths
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows


def make_random_graphs():
    """Return the edges of 30 random graphs of increasing density, plus a skewed hub node.

    The hub has about a third of all edges, and one of its spokes continues as a chain.
    """
    rng = random.Random(8)
    edges = [
        (100 * graph_id + rng.randrange(25), 100 * graph_id + rng.randrange(25))
        for graph_id in range(30)
        for _ in range(10 + 2 * graph_id)
    ]
    hub_edges = [(-1, 5000 + spoke) for spoke in range(600)]
    chain_edges = [(node, node + 1) for node in range(5599, 5615)]
    return [
        *edges,
        *hub_edges,
        *chain_edges,
        (5000, -1),
        (5001, 5000),
        (None, 1),
        (2, None),
    ]


def tarjan(edges):
    successors = defaultdict(list)
    for source, target in edges:
        if None not in (source, target):
            successors[source].append(target)
    index = {}
    lowlink = {}
    stack = []
    index_counter = count()

    def visit(node):
        index[node] = lowlink[node] = next(index_counter)
        stack.append(node)
        for successor in successors[node]:
            if successor not in index:
                yield from visit(successor)
            if successor in stack:
                lowlink[node] = min(lowlink[node], lowlink[successor])
        if lowlink[node] == index[node]:
            members = stack[stack.index(node) :]
            del stack[-len(members) :]
            if len(members) > 1 or node in successors[node]:
                yield from ((member, min(members)) for member in members)

    return [
        row for node in list(successors) if node not in index for row in visit(node)
    ]


def breadth_first_paths(edges, seeds):
    visited = frontier = {seed: [seed] for seed in seeds}
    edges = sorted(edge for edge in edges if None not in edge)
    while frontier:
        frontier_edges = [
            (source, node)
            for source, node in edges
            if source in frontier and node not in visited
        ]
        frontier = {
            node: [*visited[source], node] for source, node in reversed(frontier_edges)
        }
        visited = visited | frontier
    return [(node, len(path) - 1, path) for node, path in visited.items()]


@pytest.fixture
def passes(monkeypatch):
    """Count the intermediate results that the graph operators materialise."""
    counter = count()
    original_measure = cycles.materialise_and_measure

    def count_and_measure(*args):
        next(counter)
        return original_measure(*args)

    for module in (cycles, graph, paths):
        monkeypatch.setattr(module, "materialise_and_measure", count_and_measure)
    return counter


def create_edges_df(spark, edges):
    return create_literal_df(spark, edges, "source int, target int")


def test_strongly_connected_components_match_tarjan(spark):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "20"}):
        components_df = cycles.strongly_connected_components(
            create_edges_df(spark, make_random_graphs())
        )
    assert_same_rows(components_df, tarjan(make_random_graphs()))


def test_label_propagation_converges_in_few_passes_on_long_cycle(spark, passes):
    edges = [*((node, node + 1) for node in range(499)), (499, 0)]
    components_df = cycles.strongly_connected_components(create_edges_df(spark, edges))
    assert_same_rows(components_df, [(node, 0) for node in range(500)])
    assert next(passes) < 70


def test_shortest_paths_break_ties_by_smallest_predecessor(spark):
    seeds = [100 * graph_id + node for graph_id in range(30) for node in (0, 1)] + [-1]
    seeds_df = create_literal_df(spark, zip([*seeds, -1, None]), "node int")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "200"}):
        paths_df = paths.shortest_paths(
            create_edges_df(spark, make_random_graphs()), seeds_df
        )
    assert_same_rows(paths_df, breadth_first_paths(make_random_graphs(), seeds))


def test_shortest_paths_find_shortcut_on_long_chain_in_few_passes(spark, passes):
    chain = [(node, node + 1) for node in range(400)]
    shortcut = [(0, -1), (-9, -1), (-1, -2), (-9, -2), (-2, 200)]
    unreachable_cycle = [(-5, -6), (-6, -5), (-6, 300)]
    edges = [*chain, *shortcut, *unreachable_cycle]
    paths_df = paths.shortest_paths(
        create_edges_df(spark, edges), create_literal_df(spark, [(0,)], "node int")
    )
    assert_same_rows(paths_df, breadth_first_paths(edges, [0]))
    assert next(passes) < 30


def test_weighted_distances_scale_to_chain_of_50k_edges(spark, passes):
    chain_df = spark.range(50_000).selectExpr(
        "id AS source", "id + 1 AS target", "id AS length"
    )
    distances_df = paths.weighted_distances(chain_df, spark.range(1).toDF("node"))
    assert_same_rows(
        distances_df, [(node, node * (node - 1) // 2) for node in range(50_001)]
    )
    assert next(passes) < 25


def test_shortest_cycles_pass_through_smallest_node_of_each_component(spark):
    edges, expected = make_random_graphs(), []
    members = tarjan(edges)
    for min_node in {component for _, component in members}:
        bfs_paths = breadth_first_paths(edges, [min_node])
        *_, path = min(
            (distance, node, path)
            for node, distance, path in bfs_paths
            if (node, min_node) in edges
        )
        expected.append((min_node, [*path, min_node]))
    components_df = create_literal_df(spark, members, "node int, component int")
    cycle_edges_df = paths.filter_cycle_edges(
        create_edges_df(spark, edges), components_df
    )
    assert_same_rows(paths.shortest_cycles(cycle_edges_df), expected)
