import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martkit.operators import ordered
from martkit.operators.ordered import OrderedGroups
from martkit.plans.skew import find_hot_keys, log_scale_slice
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows, evaluate

REFERENCE_WINDOW_SQL = """
    SELECT *, lag(value) OVER w, lead(value) OVER w, sum(value) OVER w, row_number() OVER w,
           count_if(value > 2) OVER w, sum(value) OVER (PARTITION BY key), first(value) OVER w,
           last(value, true) OVER w,
           last(value, true) OVER (PARTITION BY key ORDER BY time DESC, id DESC),
           lag(value, 1, -1) OVER w, lag(value, 7, 0) OVER w, lead(value, 3, 9) OVER w
    FROM {rows} WINDOW w AS (PARTITION BY key ORDER BY time, id)"""


def build_all_scans():
    return {
        "before": ordered.lag("value"),
        "after": ordered.lead("value"),
        "so_far": ordered.running_sum("value"),
        "place": ordered.row_number(),
        "large": ordered.running_count(col("value") > 2),
        "total": ordered.group_sum("value"),
        "opening": ordered.first_value("value"),
        "last_known": ordered.last_known("value"),
        "next_known": ordered.next_known("value"),
        "or_default": ordered.lag("value", default=-1),
        "far_before": ordered.lag("value", 7, 0),
        "far_after": ordered.lead("value", 3, 9),
    }


@pytest.fixture
def rows(spark):
    choice = random.Random(3).choice
    keys = ["hot"] * 30 + [None] * 10 + list("abcdefghijklmnop")
    times = [None, *range(-20, 20)]
    data = [
        (choice(keys), choice(times), n, choice([None] * 6 + [1, 2, 3]))
        for n in range(300)
    ]
    return create_literal_df(spark, data, "key string, time int, id int, value int")


def test_scans_match_native_window_functions(spark, rows, any_skew):
    result_df = OrderedGroups.of(rows, ["key"], ["time", "id"]).scan(
        rows, **build_all_scans()
    )
    assert_same_rows(result_df, spark.sql(REFERENCE_WINDOW_SQL, rows=rows))


def test_scans_by_magnitude_match_native_window_functions(spark, rows):
    result_df = OrderedGroups.by_magnitude(["key"], ["time", "id"]).scan(
        rows, **build_all_scans()
    )
    assert_same_rows(result_df, spark.sql(REFERENCE_WINDOW_SQL, rows=rows))


def test_scan_without_partition_keys_uses_single_group(rows, any_skew):
    numbered_df = OrderedGroups.of(rows, [], ["id"]).scan(
        rows, place=ordered.row_number()
    )
    assert numbered_df.where("place = id + 1").count() == 300


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS time")
    hot_keys = find_hot_keys(df, ["key"], ["time"])
    slice_counts = (
        df.where(hot_keys.is_hot)
        .groupBy("key", hot_keys.slice_number)
        .count()
        .collect()
    )
    assert {row.key for row in slice_counts} == {-1}
    assert sum(row["count"] for row in slice_counts) == 200_000
    assert max(row["count"] for row in slice_counts) < 30_000


def test_identical_timestamps_are_sliced_by_next_order_column(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00.000001' AS time"
    df = spark.range(200_000).selectExpr("1 AS key", timestamp_expr, "id")
    hot_keys = find_hot_keys(df, ["key"], ["time", "id"])
    assert (
        df.groupBy(hot_keys.slice_number).count().agg(F.max("count")).first()[0]
        < 30_000
    )


def test_hot_key_just_above_threshold_is_detected_and_sliced_deterministically(spark):
    df = spark.range(300_000).selectExpr("if(id < 51000, -1, id) AS key", "id")
    first_run, second_run = (find_hot_keys(df, ["key"], ["id"]) for _ in range(2))
    assert df.where(first_run.slice_number != second_run.slice_number).isEmpty()


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert (
        find_hot_keys(spark.range(200_000).selectExpr("id % 100 AS key"), ["key"])
        is None
    )


def test_log_scale_slices_are_monotonic(spark):
    values = [-(2**63), -1000, -1, 0, 1, 2, 1000, 1001, 2**63 - 1]
    slices = evaluate(spark, log_scale_slice("x"), values, "bigint")
    assert slices == sorted(slices) and slices[-1] - slices[0] < 12_000
