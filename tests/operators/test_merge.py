import pytest
from pyspark.sql.functions import col, lit

from martkit.operators import merge
from martkit.operators.dedup import keep_first, keep_last
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows

SCHEMA = "key int, name string, version int"


@pytest.fixture
def target(spark):
    return create_literal_df(
        spark, [(1, "a", 5), (2, "b", 5), (None, "c", 5), (3, None, None)], SCHEMA
    )


@pytest.fixture
def source(spark):
    return create_literal_df(
        spark, [(1, None, 6), (None, "z", 5), (4, "new", 1)], SCHEMA
    )


def test_upsert_overwrites_with_null_and_matches_null_keys(target, source):
    expected = [
        (1, None, 6),
        (2, "b", 5),
        (None, "z", 5),
        (3, None, None),
        (4, "new", 1),
    ]
    assert_same_rows(merge.upsert(target, source, ["key"]), expected)


def test_upsert_respects_keep_if_null_and_insert_only_columns(target, source):
    options = {"keep_if_null": ["name"], "insert_only": ["version"], "action": "action"}
    merged_df = merge.upsert(target, source, ["key"], **options).where("key != 3")
    expected = [(1, "a", 5, "updated"), (2, "b", 5, "kept"), (4, "new", 1, "inserted")]
    assert_same_rows(merged_df, expected)


def test_upsert_if_newer_keeps_target_row_on_equal_version(target, source):
    expected = [
        (1, None, 6),
        (2, "b", 5),
        (None, "c", 5),
        (3, None, None),
        (4, "new", 1),
    ]
    assert_same_rows(
        merge.upsert_if_newer(target, source, ["key"], "version"), expected
    )


@pytest.mark.parametrize(
    "apply",
    [
        lambda target, source: merge.upsert(target, source, ["key"]),
        lambda target, source: merge.insert_ignore(target, source, ["key"]),
        lambda target, source: merge.upsert_if_newer(
            target, source, ["key"], "version"
        ),
        lambda target, source: merge.replace_range(target, source, "version", 5, 6),
    ],
    ids=["upsert", "insert_ignore", "upsert_if_newer", "replace_range"],
)
def test_merge_is_idempotent(target, source, apply):
    merged_df = apply(target, source)
    assert_same_rows(apply(merged_df, source), merged_df)


def test_null_condition_neither_updates_nor_deletes(target):
    condition = col("version") == 5
    assert_same_rows(merge.delete_where(target, condition), [(3, None, None)])
    assignments = {"key": col("version"), "version": col("key")}
    updated_df = merge.update_where(target, condition, assignments)
    assert_same_rows(
        updated_df, [(5, "a", 1), (5, "b", 2), (5, "c", None), (3, None, None)]
    )


def test_snapshot_diff_excludes_unchanged_rows(target, source):
    new_snapshot_df = merge.upsert(target, source, ["key"]).where(
        "key IS DISTINCT FROM 2"
    )
    expected = [(1, "changed"), (None, "changed"), (2, "removed"), (4, "added")]
    assert_same_rows(
        merge.snapshot_diff(target, new_snapshot_df, ["key"]).select(
            "key", "diff_type"
        ),
        expected,
    )


def test_deduplication_keeps_whole_rows_and_sorts_nulls_first(spark):
    df = create_literal_df(
        spark, [(1, "old", 1), (1, None, 2), (1, "undated", None)], SCHEMA
    )
    assert_same_rows(keep_last(df, ["key"], ["version"]), [(1, None, 2)])
    assert_same_rows(keep_first(df, ["key"], ["version"]), [(1, "undated", None)])


def test_keyed_table_rewrites_only_affected_partitions(spark, store):
    table = merge.KeyedTable(
        store, "keyed", merge.partition_by_id_range("id", block_bits=4)
    )
    table.overwrite(spark.range(64).withColumn("value", lit("old")))
    files_before_merge = set(table.read().inputFiles())
    updates_df = create_literal_df(
        spark, [(20, "new"), (100, "new")], "id bigint, value string"
    )
    table.merge(
        updates_df,
        lambda target_df, source_df: merge.upsert(target_df, source_df, ["id"]),
    )
    files_after_merge = set(table.read().inputFiles())
    assert [path.split("/")[-2] for path in files_before_merge - files_after_merge] == [
        "part=1"
    ]
    table.append_missing(spark.range(63, 65).withColumn("value", lit("new")), ["id"])
    assert files_after_merge < set(table.read().inputFiles())
    expected = [(n, "new" if n in (20, 64, 100) else "old") for n in [*range(65), 100]]
    assert_same_rows(table.read(), expected)
