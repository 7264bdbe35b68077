import random
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest

from martkit.operators import quantiles, ranking
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows, get_physical_plan

GROUPS = {
    "spread": random.Random(1).choices(range(-500, 100_000), k=100),
    "tied": [100] * 30 + [85, 115, 116, 0, 0, -3, None],
    "single": [7],
    None: [1, 2],
    "blank": [None, None],
}


@pytest.fixture
def rows(spark):
    pairs = [(key, value) for key, values in GROUPS.items() for value in values]
    data = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return create_literal_df(spark, data, "id bigint, key string, value bigint")


def test_describe_distribution_matches_exact_percentiles(rows):
    expected = []
    for key, values in GROUPS.items():
        non_null_values = sorted(value for value in values if value is not None)
        stats = [None] * 5
        if non_null_values:
            discrete_p7 = non_null_values[-(-7 * len(non_null_values) // 100) - 1]
            stats = [
                float(mean(non_null_values)),
                *np.quantile(non_null_values, [0, 0.5, 0.95]).tolist(),
                discrete_p7,
            ]
        expected.append((key, len(values), len(non_null_values), *stats))
    percentiles = {"low": 0, "median": 0.5, "high": 0.95}
    stats_df = quantiles.describe_distribution(
        rows, ["key"], "value", percentiles, {"seventh": 0.07}
    )
    assert_same_rows(stats_df, expected)


@pytest.mark.parametrize("buckets", [1, 7])
def test_equal_count_buckets_match_ntile(rows, buckets):
    ntile_df = rows.where("value IS NOT NULL").selectExpr(
        "key",
        f"ntile({buckets}) OVER (PARTITION BY key ORDER BY value) AS bucket",
        "value",
    )
    buckets_df = quantiles.equal_count_buckets(rows, ["key"], "value", buckets)
    assert_same_rows(buckets_df, ntile_df.groupBy(*ntile_df.columns).count())


def test_peer_statistics_match_brute_force(rows, any_skew):
    non_null_rows = [tuple(row) for row in rows.collect() if row.value is not None]
    expected = []
    for row_id, key, row_value in non_null_rows:
        candidates = [
            value
            for other_id, other_key, value in non_null_rows
            if other_key == key and other_id != row_id
        ]
        peers = [
            value
            for value in candidates
            if 85 * row_value <= 100 * value <= 115 * row_value
        ]
        stats = (min(peers), max(peers), float(mean(peers))) if peers else (None,) * 3
        expected.append((row_id, key, row_value, len(peers), *stats))
    stats_df = ranking.peer_statistics(rows, ["key"], "value", Decimal("0.15"), "id")
    assert_same_rows(stats_df, expected)


def test_nth_highest_returns_null_row_when_too_few_distinct_values(rows):
    assert_same_rows(
        ranking.nth_highest(rows.where("value = 100"), "value", 2), [(None,)]
    )
    assert_same_rows(
        ranking.nth_highest(rows.where("key = 'tied'"), "value", 3), [(100,)]
    )


def test_lowest_ids_returns_exactly_first_n_rows(rows, any_skew):
    assert_same_rows(ranking.lowest_ids(rows, "id", 17), rows.where("id < 17"))


def test_top_n_with_offset_preserves_global_rank(rows):
    page_df = ranking.top_n(rows, ["id"], 2, offset=5)
    assert_same_rows(page_df.select("place", "id"), [(6, 5), (7, 6)])


def test_top_n_per_group_applies_limit_before_shuffle(rows):
    plan = get_physical_plan(ranking.top_n_per_group(rows, ["key"], ["id"], 2))
    assert "row_number(), 2, Partial" in plan
