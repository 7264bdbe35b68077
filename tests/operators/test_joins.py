import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from martkit.operators.asof import asof_join
from martkit.operators.joins import (
    broadcast_if_small,
    relational_divide,
    lookup_join,
    salted_join,
)
from martkit.plans.skew import find_hot_keys
from martkit.session import session_settings
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows, get_physical_plan


def test_asof_join_matches_brute_force(spark, any_skew):
    choice = random.Random(5).choice
    keys = [1] * 9 + [2, 3, 4, None]
    times = [None, *range(60)]
    rows = [(n, choice(keys), choice(times)) for n in range(300)] + [
        (n, 1, 30) for n in range(40)
    ]
    versions = [
        (choice(keys), choice(times[::10]), n, choice(["a", None])) for n in range(25)
    ]

    def get_version_as_of(key, time):
        if key is None or time is None:
            return None, None, None
        candidates = [
            v[1:] for v in versions if v[0] == key and v[1] is not None and v[1] <= time
        ]
        return max(candidates, default=(None, None, None))

    joined_df = asof_join(
        create_literal_df(spark, rows, "id int, key int, time int"),
        create_literal_df(
            spark, versions * 2, "key int, since int, number int, value string"
        ),
        ["key"],
        "time",
        "since",
        tiebreak=["number"],
    )
    assert_same_rows(joined_df, [(*row, *get_version_as_of(*row[1:])) for row in rows])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, any_skew, how):
    left_df = spark.range(90).selectExpr(
        "nullif(if(id < 50, 1, id % 9), 8) AS key", "id"
    )
    right_df = create_literal_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, name string"
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], find_hot_keys(left_df, ["key"]), "id", how
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, skew_join_conf):
        df = spark.range(0, 30_000, 1, 4).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id"
        )
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_salted_lookup_join_balances_partitions_without_aqe(spark):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_aqe_conf):
        df = spark.range(300_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
        joined_df = lookup_join(
            df, df.groupBy("key").count(), ["key"], "inner", spread_by="id"
        )
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 60_000


def test_only_small_tables_are_broadcast(spark):
    left_df = spark.range(1000)
    right_df = spark.range(100).withColumn("text", lit("x" * 100))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            left_df.join(broadcast_if_small(right_df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            left_df.join(broadcast_if_small(right_df, 5000), "id")
        )


def test_relational_divide_ignores_duplicate_items(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "c"), (3, None)]
    matched_df = relational_divide(
        create_literal_df(spark, rows, "id int, item string"), "id", "item", ["a", "b"]
    )
    assert_same_rows(matched_df, [(2,)])
