"""Declare, enforce and extend schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.errors import SchemaError


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string such as ``id bigint NOT NULL``; return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows via Arrow, so reads need no Python worker."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def find_mismatched_columns(actual: StructType, expected: StructType) -> list[str]:
    """Return the ``expected`` columns that are missing from ``actual`` or differ in type."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    return [
        column.name
        for column in expected
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]


def required(name: str) -> Column:
    """Return the column ``name`` with a not-null check that fails the query on the first null."""
    return coalesce(name, raise_error(f"{name} must not be null")).alias(name)


def enforce_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the columns of ``schema``, checking types eagerly and not-null constraints lazily."""
    schema = as_schema(schema)
    mismatched = find_mismatched_columns(df.schema, schema)
    if mismatched:
        raise SchemaError(
            f"columns missing or of another type: {', '.join(mismatched)}"
        )
    return df.select(
        *(
            column.name if column.nullable else required(column.name)
            for column in schema
        )
    )
