import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from martkit.operators.asof import asof_join
from martkit.operators.bands import band_join, nearest_peers
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows

VALUES = [
    None,
    -5,
    0,
    1,
    84,
    85,
    99,
    101,
    115,
    116,
    5000,
    2**63 - 1,
    2**63 - 2,
    *[100] * 6,
]


@pytest.mark.parametrize("tolerance", ["0.15", "0"])
def test_band_join_matches_brute_force(spark, any_skew, tolerance):
    rng = random.Random(2)
    keys = ["a", "a", "a", "b", "c", None]
    rel_tol = Decimal(tolerance)
    right_rows = [(n, rng.choice(keys), rng.choice(VALUES)) for n in range(60)]
    random_rows = [
        (rng.randrange(70), rng.choice(keys), rng.choice(VALUES)) for _ in range(200)
    ]
    left_rows = [
        (n, *row) for n, row in enumerate([*random_rows, *right_rows, (None, "a", 100)])
    ]
    expected = []
    for row_number, left_id, left_key, left_value in left_rows:
        peers = [
            (abs(right_value - left_value), right_id, right_value)
            for right_id, right_key, right_value in right_rows
            if None not in (left_key, left_value, right_value)
            and right_key == left_key
            and right_id != left_id
            if left_value * (1 - rel_tol) <= right_value <= left_value * (1 + rel_tol)
            and left_value >= 0
        ]
        expected.append(
            (
                row_number,
                left_id,
                left_key,
                left_value,
                len(peers),
                *min(peers, default=[None] * 3)[1:],
            )
        )
    joined_df = band_join(
        create_literal_df(
            spark, left_rows, "number int, id int, key string, value bigint"
        ),
        create_literal_df(spark, right_rows, "id int, key string, value bigint"),
        ["key"],
        "value",
        rel_tol,
        id_column="id",
        spread_by="number",
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize(("tolerance", "count"), [("0.15", 3), ("1", 1)])
def test_nearest_peers_matches_brute_force(spark, any_skew, tolerance, count):
    rng = random.Random(3)
    keys = ["a", "a", "a", "b", "c", None]
    rel_tol = Decimal(tolerance)
    values = [*VALUES, *range(80, 120, 2)]
    right_rows = [(n, rng.choice(keys), rng.choice(values)) for n in range(90)]
    random_rows = [
        (rng.randrange(99), rng.choice(keys), value)
        for value in [*VALUES, *range(60, 140)]
    ]
    left_rows = [
        (n, *row)
        for n, row in enumerate(
            [*random_rows, *right_rows, (None, "a", 100), (1, "d", 100)]
        )
    ]
    left_rows += left_rows[-20:]
    expected = []
    for row_number, left_id, left_key, left_value in left_rows:
        peers = sorted(
            (abs(right_value - left_value), right_id, right_value)
            for right_id, right_key, right_value in right_rows
            if None not in (left_key, left_value, right_value)
            and right_key == left_key
            and right_id != left_id
            if left_value * (1 - rel_tol) <= right_value <= left_value * (1 + rel_tol)
            and left_value >= 0
        )
        for rank, (_, *peer) in enumerate(peers[:count], 1):
            expected.append((row_number, left_id, left_key, left_value, rank, *peer))
    peers_df = nearest_peers(
        create_literal_df(
            spark, left_rows, "number int, id int, key string, value bigint"
        ),
        create_literal_df(spark, right_rows, "id int, key string, value bigint"),
        ["key"],
        "value",
        rel_tol,
        count=count,
        id_column="id",
        spread_by="number",
    )
    assert_same_rows(peers_df, expected)


def test_asof_join_ignores_versions_outside_tolerance(spark):
    days = [date(2024, 1, day) for day in (1, 2, 4, 5)]
    left_df = create_literal_df(spark, [(1, day) for day in days], "key int, day date")
    versions_df = create_literal_df(
        spark, [(1, days[1], "x")], "key int, since date, value string"
    )
    joined_df = asof_join(
        left_df, versions_df, ["key"], "day", "since", tolerance=timedelta(days=2)
    )
    assert_same_rows(
        joined_df.select("day", "value"), zip(days, [None, "x", "x", None], strict=True)
    )
