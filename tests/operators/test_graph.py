import random
from collections import Counter
from itertools import combinations

from martkit.operators import graph
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows


def test_walk_hierarchy_handles_deep_chains_orphans_and_cycles(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 130))]
    orphans = [(200, 999), *((n, n - 1) for n in range(201, 210))]
    cycles = [(300, 300), (301, 302), (302, 303), (303, 301), (304, 303)]
    hierarchy_df = create_literal_df(
        spark, chain + orphans + cycles, "id int, boss int"
    )
    expected = [(n, "rooted", list(range(n + 1))) for n, _ in chain]
    expected += [(n, "orphan", None) for n, _ in orphans]
    expected += [(n, "cycle", None) for n, _ in cycles]
    assert_same_rows(graph.walk_hierarchy(hierarchy_df, "id", "boss"), expected)


def test_shortest_distances_use_shortcuts_and_terminate_on_cycles(spark):
    edges = [
        *((n, n + 1) for n in range(15)),
        (0, 3),
        (15, 0),
        (4, 4),
        (99, 0),
        (2, None),
    ]
    edges_df = create_literal_df(spark, edges * 2, "source int, target int")
    distances_df = graph.shortest_distances(
        edges_df, create_literal_df(spark, [(0,)], "node int")
    )
    assert_same_rows(distances_df, [(n, n if n < 3 else n - 2) for n in range(16)])


def test_walk_levels_revisits_nodes(spark):
    edges_df = create_literal_df(
        spark, [("a", "b"), ("b", "a"), ("b", "c")], "source string, target string"
    )
    levels_df = graph.walk_levels(
        edges_df, create_literal_df(spark, [("a",)], "node string"), 3
    )
    assert_same_rows(levels_df, [(1, "a"), (2, "b"), (3, "a"), (3, "c")])


def test_co_occurrence_matches_brute_force(spark):
    rng = random.Random(4)
    baskets = [rng.choices([-300, -1, 0, 1, 2, 255, 256], k=n % 5) for n in range(60)]
    baskets.append(list(range(-100, 900, 7)))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    pairs_df = graph.co_occurrence(
        create_literal_df(spark, basket_items, "id int, item bigint"), "id", "item"
    )
    item_counts = Counter(item for basket in baskets for item in set(basket))
    assert_same_rows(
        pairs_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
        ],
    )
