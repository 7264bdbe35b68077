import pytest

from martkit.errors import DataQualityError
from martkit.jobs.modelling import posting_key_map
from martkit.operators import key_map
from martkit.operators.key_map import KeyMap, number_rows
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import Table
from tests.support import assert_same_rows, get_physical_plan


def codes(spark, *values):
    return create_literal_df(spark, zip(values), "code string")


def test_number_rows_assigns_ordered_ids_without_single_partition(
    spark, failing_executors
):
    df = spark.range(20_000).selectExpr("id * 7919 % 20011 AS value")
    numbered_df = number_rows(df, ["value"], "number", after=2**40)
    sorted_values = sorted(n * 7919 % 20011 for n in range(20_000))
    assert_same_rows(
        numbered_df, zip(sorted_values, range(2**40 + 1, 2**41), strict=False)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_surrogate_keys_are_stable_across_loads_and_retries(spark, store, monkeypatch):
    mapping = KeyMap(store.table("map"), ["code"], "key")
    mapping.extend(codes(spark, "b", "B", None, "b"), 1)
    second_load_df = codes(spark, "é", "a", None, "b ", "b")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "publish", lambda *_, **kwargs: 1 / 0)
        mapping.extend(second_load_df, 2)
    mapping.extend(second_load_df, 2)
    mapping.extend(second_load_df, 3)
    expected = zip(
        [None, "B", "b", "a", "b ", "é"], range(1, 7), [1, 1, 1, 2, 2, 2], strict=True
    )
    assert_same_rows(mapping.table.read(), expected)
    keyed_df = mapping.attach(codes(spark, None, "a", "new"), spread_by="code")
    assert_same_rows(keyed_df, [(None, 1), ("a", 4), ("new", None)])


def test_duplicate_surrogate_keys_are_not_published(spark, store, monkeypatch):
    mapping = KeyMap(store.table("map"), ["code"], "key")
    duplicate_keys_df = codes(spark, "a", "b").selectExpr("code", "1L AS key")
    monkeypatch.setattr(key_map, "number_rows", lambda *_, after: duplicate_keys_df)
    with pytest.raises(DataQualityError, match="key"):
        mapping.extend(codes(spark, "a", "b"), 1)
    assert not mapping.table.exists()


def test_each_load_is_stored_with_surrogate_keys(spark, awkward_dir, store):
    keys_df = posting_key_map(spark, awkward_dir, store.root).drop("load_no")
    loaded_df = store.table("keyed_postings/load_3").read()
    assert (
        loaded_df.count() == 400
        and loaded_df.select(*keys_df.columns).subtract(keys_df).count() == 0
    )
