"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from martkit.jobs import Job, get_equivalent_sql
from martkit.sources.schemas import create_literal_df
from martkit.sources.warehouse import SCHEMAS, table_path
from martkit.streaming.sinks import get_checkpoint_path

NONDETERMINISTIC_COLUMNS = {"stream_message_dedup": ["feed_id"]}


def get_sample_data_dir(name: str) -> str:
    """Return the path to a sample warehouse, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_warehouse(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a warehouse of the given rows. Other tables are empty, and other columns null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        schema = pq.read_schema(table_path(get_sample_data_dir("sf0.001"), name))
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> str:
    """Add a Parquet file to a table directory, with a later modification time than existing files."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    schema = pq.read_schema(table_path(get_sample_data_dir("sf0.001"), table_name))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{file_index}.parquet"
    )
    os.utime(table_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the warehouse tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def to_sorted_rows(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted((tuple(row) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result's column names, types and rows match those of a DuckDB query."""
    expected = run_sql(query, data_dir)
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected)


def assert_job_matches_sql(job: Job, result_df: DataFrame, data_dir: str) -> None:
    """Assert that a job's result matches its equivalent SQL, ignoring nondeterministic columns."""
    deterministic_df = result_df.drop(*NONDETERMINISTIC_COLUMNS.get(job.__name__, ()))
    assert_matches_sql(deterministic_df, get_equivalent_sql(job), data_dir)


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type="string"
) -> list:
    """Evaluate an expression on column ``x`` for each of ``values``, preserving input order."""
    df = create_literal_df(spark, enumerate(values), f"place int, x {data_type}")
    return [result for _, result in sorted(df.select("place", expression).collect())]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, since ``explain`` only prints it."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def state_rows(spark: SparkSession, sink_path: str, **options) -> int:
    """Count the keys in the latest state store version of the stream writing to ``sink_path``."""
    return spark.read.load(
        get_checkpoint_path(sink_path), "statestore", **options
    ).count()


def list_data_files(directory: str | Path) -> list[Path]:
    """Recursively list the Parquet part files in a local directory."""
    return sorted(Path(directory).rglob("part-*.parquet"))
