import random
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, floor

from martkit.operators import behaviour, timeseries
from martkit.operators.ordered import OrderedGroups
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows

START_DATE = date(2024, 1, 1)


def test_inactivity_equal_to_gap_continues_session(spark):
    gap = timedelta(minutes=30)
    start = datetime(2024, 1, 1, 0, 10)
    times = [
        start,
        start,
        start + gap,
        start + 2 * gap + timedelta(microseconds=1),
        None,
    ]
    events_df = create_literal_df(
        spark, [(1, time) for time in times], "user int, time timestamp_ntz"
    )
    sessions = behaviour.sessionize(events_df, ["user"], "time", gap).groupBy(
        "session_no"
    )
    assert_same_rows(sessions.sum("events"), [(1, 3), (2, 1)])


@pytest.mark.parametrize("min_length", [1, 4])
def test_runs_match_groupby_over_sorted_events(spark, any_skew, min_length):
    choice = random.Random(2).choice
    events = [
        (choice([0] * 9 + list(range(30))), n, choice(["a", "a", "a", None]))
        for n in range(400)
    ]
    events += [(0, n, "long") for n in range(400, 440)]
    expected = []
    for (key, kind), run in groupby(sorted(events), lambda event: (event[0], event[2])):
        times = [event[1] for event in run]
        if len(times) >= min_length:
            expected.append((key, kind, times[0], times[-1], len(times)))
    df = create_literal_df(spark, events, "key int, time int, kind string")
    runs_df = behaviour.runs(
        df, OrderedGroups.of(df, ["key"], ["time"]), "kind", min_length
    )
    assert_same_rows(
        runs_df.select("key", "kind", "first.time", "last.time", "run_length"), expected
    )


def test_runs_at_opposite_ends_of_slice_are_not_merged(spark):
    kinds = "aabaa" + "aaxyb" + "bbbbb" + "baaab"
    df = create_literal_df(spark, enumerate(kinds), "time int, kind string")
    groups = OrderedGroups([], ["time"], floor(col("time") / 5))
    runs_df = behaviour.runs(df, groups, "kind", 2).select("first.time", "run_length")
    assert_same_rows(runs_df, [(0, 2), (3, 4), (9, 7), (16, 3)])


def test_funnel_steps_require_strictly_increasing_times(spark):
    events = [
        (1, "a", 1),
        (1, "b", 1),
        (2, "b", 1),
        (2, "a", 2),
        (2, "b", 3),
        (3, "b", 1),
    ]
    df = create_literal_df(spark, events, "user int, kind string, time int")
    steps = [col("kind") == kind for kind in "ab"]
    progress_df = behaviour.funnel_progress(df, ["user"], "time", steps)
    assert_same_rows(progress_df, [(1, 1, 1), (1, 2, 2), (2, 2, 3)])


def test_moving_mean_is_unaffected_by_block_boundaries(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS key", "id div 2 + 1 AS place", "nullif(id * id % 11, 4) AS value"
    )
    window_spec = "PARTITION BY key ORDER BY place ROWS 4 PRECEDING"
    expected_df = df.selectExpr("*", f"avg(value) OVER ({window_spec})")
    actual_df = timeseries.moving_mean(
        df, ["key"], "place", "value", 5, "mean", rows_per_block=7
    )
    assert_same_rows(actual_df, expected_df)


def create_daily_counts_df(spark, counts):
    rows = [
        (START_DATE + timedelta(n), count)
        for n, count in enumerate(counts)
        if count is not None
    ]
    return create_literal_df(spark, rows, "day date, n bigint")


def test_lagged_value_is_null_when_previous_day_is_missing(spark):
    lagged_df = timeseries.with_lagged_values(
        create_daily_counts_df(spark, [1, 2, None, 4]), [], "day", 1, {"n": "before"}
    )
    assert_same_rows(lagged_df.select("n", "before"), [(1, None), (2, 1), (4, None)])


@pytest.mark.parametrize(
    ("counts", "status"),
    [
        ([9, 10, 11, 13], "normal"),
        ([9, 10, 11, 14], "high"),
        ([9, 10, 11, 6], "low"),
        ([5, 5, 5, 5], "normal"),
        ([10**12] * 3 + [10**12 + 1], "high"),
    ],
)
def test_flags_only_counts_beyond_three_standard_deviations(spark, counts, status):
    result_df = timeseries.detect_anomalies(
        create_daily_counts_df(spark, counts), [], "day", "n", 3, 3
    )
    assert result_df.orderBy(desc("day")).first().status == status
