from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from martkit.errors import DataQualityError, SchemaError
from martkit.session import session_settings
from martkit.sources.files import get_shared_folder
from martkit.sources.schemas import enforce_schema, create_literal_df
from martkit.sources.tables import TableStore, use_concurrent_writers
from tests.support import assert_same_rows, list_data_files

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_overwrite_can_read_from_target_table(spark, store):
    table = store.table("numbers")
    table.overwrite(spark.range(2))
    table.overwrite(table.read().selectExpr("id + 10 AS id"), reason="shifted")
    assert_same_rows(table.read(), [(10,), (11,)])
    assert_same_rows(spark.read.parquet(*table.paths(table.manifest())), [(10,), (11,)])
    assert [path.name for path in Path(table.root).glob("*.json*")] == ["manifest.json"]
    assert table.notes() == {"reason": "shifted"}


def test_staged_and_failed_writes_are_not_visible_to_readers(spark, store):
    table = store.table("numbers")
    table.overwrite(spark.range(1))
    table.stage(spark.range(5))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(50).where(assert_true(col("id") < 49).isNull()))
    assert_same_rows(table.read(), [(0,)])


def test_append_rejects_new_columns_and_type_changes(spark, store):
    table = store.table("growing")
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    assert_same_rows(table.read(), [(0,), (1,)])
    with pytest.raises(SchemaError, match="label"):
        table.append(create_literal_df(spark, [(1, "new")], "id bigint, label string"))
    with pytest.raises(SchemaError, match="id"):
        table.append(create_literal_df(spark, [("x",)], "id string"))


def test_replace_partitions_clears_only_target_partitions(spark, store):
    table = store.table("days", "day")
    df = create_literal_df(
        spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], "day date, n int"
    )
    files_before = set(table.overwrite(df).inputFiles())
    table.replace_partitions(df.limit(0), [MONDAY])
    assert_same_rows(table.read(), [(TUESDAY, 2), (None, 3)])
    assert set(table.read().inputFiles()) < files_before
    with pytest.raises(DataQualityError, match="outside"):
        table.replace_partitions(df, [MONDAY])
    with pytest.raises(SchemaError, match="partitioned by day"):
        store.table("days").append(df)


def test_default_store_root_is_under_checkpoint_dir(spark):
    assert TableStore(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_concurrent_writers_split_row_group_size_across_files(spark, store):
    table = store.table("interleaved", "part")
    row_group_bytes = 400_000
    df = spark.range(0, 200_000, 1, 1).selectExpr("xxhash64(id) AS x", "id % 4 AS part")
    with session_settings(spark, {"parquet.block.size": str(row_group_bytes)}):
        with use_concurrent_writers(spark, 4):
            table.overwrite(df)
        assert spark.conf.get("parquet.block.size") == str(row_group_bytes)
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    footers = [pq.read_metadata(file) for file in list_data_files(table.root)]
    assert [footer.num_rows for footer in footers] == [50_000] * 4
    assert all(
        footer.row_group(0).total_byte_size < row_group_bytes / 3 for footer in footers
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_enforce_schema_rejects_wrong_types_and_nulls(spark):
    df = create_literal_df(spark, [(1,), (None,)], "id int")
    with pytest.raises(SchemaError, match="id, name"):
        enforce_schema(df, "id bigint, name string")
    with pytest.raises(PySparkException, match="id must not be null"):
        enforce_schema(df, "id int NOT NULL").collect()
