"""Table profiling: column statistics, integer downcasting and content checksums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    md5,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructField

from martkit.functions.numbers import exact_sum, narrowest_integer_type

_HASH_DIGITS = 15
_NULL_TEXT = "<null>"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, null count, exact distinct count, min, max and narrowest type."""
    summaries = array(*(_summarise_column(field) for field in df.schema))
    stats_df = df.agg(summaries.alias("summaries")).select(inline("summaries"))
    distinct_counts_df = (
        df.select(*(col(name).cast("string") for name in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name")
        .agg(count_distinct("value").alias("distinct_count"))
    )
    return stats_df.join(distinct_counts_df, "column_name", "left").select(
        "column_name",
        "data_type",
        "null_count",
        zeroifnull("distinct_count").alias("distinct_count"),
        "min_value",
        "max_value",
        "narrowest_type",
    )


def _summarise_column(field: StructField) -> Column:
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        count_if(isnull(field.name)).alias("null_count"),
        F.min(field.name).cast("string").alias("min_value"),
        F.max(field.name).cast("string").alias("max_value"),
        _infer_narrowest_type(field).alias("narrowest_type"),
    )


def _infer_narrowest_type(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return narrowest_integer_type(F.min(field.name), F.max(field.name))
    return lit(None).cast("string")


def downcast_integers(df: DataFrame) -> DataFrame:
    """Cast every integer column to the narrowest type that fits its current values."""
    integer_fields = [
        field for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    if not integer_fields:
        return df
    target_types = df.agg(
        *(_infer_narrowest_type(field).alias(field.name) for field in integer_fields)
    ).first()
    return df.withColumns(
        {
            name: col(name).cast(dtype)
            for name, dtype in target_types.asDict().items()
            if dtype
        }
    )


def content_hash(columns: Sequence[str]) -> Column:
    """Aggregate rows into a 60-bit hash that is order-independent but sensitive to duplicates.

    The hash is the sum of the rows' MD5 prefixes, so any engine can reproduce it.
    """
    string_values = [
        coalesce(col(name).cast("string"), lit(_NULL_TEXT)) for name in columns
    ]
    md5_prefix = substring(md5(concat_ws("|", *string_values)), 1, _HASH_DIGITS)
    hash_sum = exact_sum(conv(md5_prefix, 16, 10).cast("bigint"))
    return zeroifnull(hash_sum % 16**_HASH_DIGITS).cast("bigint")


def row_checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into a fast checksum for comparing a table before and after a rewrite."""
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    return exact_sum(xxhash64(*columns, *(isnull(name) for name in columns)))
