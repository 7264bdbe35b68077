import pytest

from martkit.errors import DataQualityError
from martkit.sources import layout
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def fragmented(spark, store):
    ids_df = spark.range(0, 3000, 1, 6)
    df = ids_df.selectExpr("nullif(id % 2, 0) AS part", "md5(string(id)) AS x")
    table = store.table("fragmented", "part")
    table.overwrite(df)
    return table, df


def test_compaction_reduces_file_count_and_preserves_rows(fragmented):
    table, df = fragmented
    assert layout.compact(table) == {None: (6, 1), 1: (6, 1)}
    assert_same_rows(table.read(), df)


def test_target_size_determines_file_count(fragmented):
    table, _ = fragmented
    assert all(1 < after < 6 for _, after in layout.compact(table, 20_000).values())
    assert all(after == before for before, after in layout.compact(table, 10).values())


def test_compaction_that_changes_rows_is_not_published(fragmented, monkeypatch):
    table, df = fragmented
    monkeypatch.setattr(
        layout, "spread_over_files", lambda input_df, *_: input_df.where("x > '1'")
    )
    with pytest.raises(DataQualityError):
        layout.compact(table)
    assert_same_rows(table.read(), df)


def test_z_order_enables_file_skipping_on_every_column(spark, store):
    df = spark.range(8000).selectExpr(
        "id",
        "id % 20 AS a",
        "char(97 + id div 20 % 20) AS b",
        "pow(2, id div 400) AS c",
    )
    clustered_df = store.table("clustered").overwrite(
        layout.repartition_by_z_order(df, ["a", "b", "c"], "id", 32)
    )
    assert_same_rows(clustered_df, df)
    stats_df = layout.file_statistics(clustered_df, ["a", "b", "c"])
    for column, value in {"a": 3, "b": "d", "c": 8.0}.items():
        assert (
            0
            < stats_df.where(
                layout.file_overlaps_ranges({column: (value, value)})
            ).count()
            <= 20
        )


def test_bucketed_table_avoids_shuffle_regardless_of_size(spark, store, monkeypatch):
    monkeypatch.setattr(layout.files, "size_in_bytes", lambda *_: 2**50)
    table = layout.BucketedTable("two_buckets", store.path("buckets"), "id", 2)
    table.create(spark.range(0, 100, 1, 4))
    assert "Exchange" not in get_physical_plan(table.read(spark).distinct())
    assert_same_rows(table.read(spark), spark.range(100))
