import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from martkit.errors import DataQualityError, LoadError, SchemaError
from martkit.sources.catalog import PartitionedTable
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from tests.support import assert_same_rows, list_data_files

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
INITIAL_ROWS = [(1, MONDAY), (2, TUESDAY), (3, None)]


def create_dated_df(spark, rows):
    return create_literal_df(spark, rows, "n int, day date")


@pytest.fixture
def table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "Ann's hourly marts"))
    daily_table = PartitionedTable(store, "days", "n int", "day")
    daily_table.create_if_missing(create_dated_df(spark, INITIAL_ROWS))
    return daily_table


def test_empty_load_clears_target_partitions_without_deleting_files(
    spark, table, tmp_path
):
    files_before = list_data_files(tmp_path)
    table.replace_partitions(create_dated_df(spark, []), [MONDAY, WEDNESDAY])
    table.create_if_missing(create_dated_df(spark, INITIAL_ROWS))
    assert_same_rows(
        spark.newSession().sql(f"SELECT * FROM {table.name}"), INITIAL_ROWS[1:]
    )
    assert list_data_files(tmp_path) == files_before


def test_filtered_read_prunes_partitions(spark, table, tmp_path):
    (monday_file,) = (
        path
        for path in list_data_files(tmp_path)
        if path.parent.name == f"day={MONDAY}"
    )
    # Deliberately corrupt the file so the read fails unless its partition is pruned.
    monday_file.write_bytes(b"not Parquet")
    assert_same_rows(table.read().where(col("day") > MONDAY), [(2, TUESDAY)])


def test_rejected_and_failed_loads_leave_table_unchanged(spark, table):
    with pytest.raises(DataQualityError, match="outside"):
        table.replace_partitions(
            create_dated_df(spark, [(4, MONDAY), (5, None)]), [MONDAY]
        )
    with pytest.raises(SchemaError, match="n"):
        table.replace_partitions(
            create_literal_df(spark, [], "n string, day date"), [MONDAY]
        )
    failing_df = spark.range(9).select(
        expr("int(1 div (id - 8)) AS n"), lit(MONDAY).alias("day")
    )
    with pytest.raises(PySparkException):
        table.replace_partitions(failing_df, [MONDAY])
    table.replace_partitions(create_dated_df(spark, [(6, WEDNESDAY)]), [WEDNESDAY])
    assert_same_rows(table.read(), [*INITIAL_ROWS, (6, WEDNESDAY)])


def test_interrupted_partition_swap_completes_on_next_access(spark, table, monkeypatch):
    def swap_partition_then_fail(*args):
        PartitionedTable._point_at(table, *args)
        raise OSError("stopped between two partitions")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "_point_at", swap_partition_then_fail)
        table.replace_partitions(
            create_dated_df(spark, [(4, MONDAY), (5, TUESDAY)]), [MONDAY, TUESDAY]
        )
    assert_same_rows(table.read(), [(4, MONDAY), (5, TUESDAY), (3, None)])


def test_dropped_catalog_entry_is_rebuilt_from_latest_load_per_partition(spark, table):
    rng, expected = random.Random(4), INITIAL_ROWS
    for load_id in range(10, 14):
        partitions = rng.sample([MONDAY, TUESDAY, WEDNESDAY], 2)
        rows = [(load_id, rng.choice(partitions)) for _ in range(2)]
        table.replace_partitions(create_dated_df(spark, rows), partitions)
        expected = [row for row in expected if row[1] not in partitions] + rows
    assert_same_rows(table.read(), expected)
    spark.sql(f"DROP TABLE {table.name}")
    assert_same_rows(table.read(), expected)


def test_rejects_table_name_registered_at_another_location(spark, table, store):
    with pytest.raises(LoadError, match="another folder"):
        PartitionedTable(store, "days", "n int", "day", table.name).read()
