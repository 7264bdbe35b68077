"""Helpers for JSON whose fields may be missing, null or of an unexpected type.

Values are kept as VARIANT until their JSON type has been checked, because a cast would silently
coerce the number 5 to the string "5" and vice versa.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_size,
    concat,
    get,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    parse_json,
    regexp_extract_all,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from martkit.functions.columns import ColumnOrName, with_pushdown_barrier, bind_once
from martkit.functions.parsing import parse_boolean, parse_integer

JSON_OBJECT_SCHEMA = "map<string, variant>"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Matches one token of valid JSON: a string, a bracket or comma, or a run of other non-whitespace.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],]|[^"{}\[\],\s]++'


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, schema: str = JSON_OBJECT_SCHEMA
) -> DataFrame:
    """Parse ``input_col`` as a single JSON object and add it as the map or struct ``output_col``.

    Any other input yields null. Duplicate keys resolve to the last value; Spark only supports this
    through a session config, which this function enables. Spark also stops parsing after the first
    value, so the input is wrapped in an array with its own hash as a sentinel second element.
    Checking the sentinel rejects trailing garbage, and the input cannot forge it.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel = sha2(input_col, 256)
    wrapped = try_parse_json(
        concat(lit("["), input_col, lit(',"'), sentinel, lit('"]'))
    )
    is_fully_parsed = try_variant_get(output_col, "$[1]", "string") == sentinel
    document = when(is_fully_parsed, try_variant_get(output_col, "$[0]", schema))
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, with_pushdown_barrier(document)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array' or 'object'; null for null."""
    spark_type = lower(substring_index(schema_of_variant(value), "<", 1))
    is_json_type_name = spark_type.isin("string", "boolean", "array", "object")
    return when(is_json_type_name, spark_type).when(spark_type != "void", "number")


def _variant_if_type(value: Column, *types: str) -> Column:
    return when(schema_of_variant(value).isin(*types), value)


def json_field(value: Column, key: str) -> Column:
    """Return a nested field, or null if ``value`` is not an object or ``key`` is missing."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def json_string(value: Column) -> Column:
    """Return a JSON string, or null for any other type."""
    return _variant_if_type(value, "STRING").cast("string")


def json_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for any other value."""
    return _variant_if_type(value, "BIGINT").cast("bigint")


def json_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other type."""
    return _variant_if_type(value, "BOOLEAN").cast("boolean")


def json_array(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def json_strings(value: Column) -> Column:
    """Return the string elements of a JSON array, skipping other types."""
    return array_compact(transform(json_array(value), json_string))


def integer_or_digits(value: Column, signed: bool = False) -> Column:
    """Parse an integer of up to 18 digits from a JSON number or string."""
    return parse_integer(
        _variant_if_type(value, "BIGINT", "STRING").cast("string"), signed
    )


def boolean_or_word(value: Column) -> Column:
    """Parse a JSON boolean or a case-insensitive "true" or "false" string."""
    return parse_boolean(value.try_cast("string"))


def is_present(value: Column) -> Column:
    """Check whether a field exists and is not JSON null."""
    return isnotnull(value) & ~is_variant_null(value)


def set_json_field(text: Column, key: str, value: object) -> Column:
    """Add or replace a top-level member in a string containing a valid JSON object.

    The tokens of other members are copied verbatim, so numbers are never rounded or overflowed.
    """
    new_member = lit(f"{json.dumps(key)}:{json.dumps(value)}")
    other_members = F.filter(
        _tokenize_members(text),
        lambda tokens: parse_json(tokens[0]).cast("string") != key,
    )
    members = array_append(
        transform(other_members, lambda tokens: array_join(tokens, "")), new_member
    )
    return concat(lit("{"), array_join(members, ","), lit("}"))


def _tokenize_members(text: Column) -> Column:
    """Split a JSON object on its top-level braces and commas into one token array per member."""

    def build_state(depth: Column, position: Column, boundaries: Column) -> Column:
        return struct(
            depth.alias("depth"), position.alias("place"), boundaries.alias("cuts")
        )

    def update_state(acc: Column, token: Column) -> Column:
        opens, closes = (token.isin(*brackets).cast("int") for brackets in ("{[", "}]"))
        is_boundary = (acc.depth == 0) | ((acc.depth == 1) & token.isin(",", "}"))
        boundaries = when(is_boundary, array_append(acc.cuts, acc.place)).otherwise(
            acc.cuts
        )
        return build_state(acc.depth + opens - closes, acc.place + 1, boundaries)

    def slice_members(tokens: Column, boundaries: Column) -> Column:
        members = transform(
            boundaries,
            lambda start, i: F.slice(
                tokens, start + 1, get(boundaries, i + 1) - start - 1
            ),
        )
        return F.filter(members, lambda member: array_size(member) > 0)

    def split_members(tokens: Column) -> Column:
        initial = build_state(lit(0), lit(1), array().cast("array<int>"))
        return bind_once(
            aggregate(tokens, initial, update_state).cuts,
            lambda boundaries: slice_members(tokens, boundaries),
        )

    return bind_once(
        regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0), split_members
    )


def to_json_object(*fields: ColumnOrName) -> Column:
    """Serialize columns to a JSON object, keeping nulls and writing TIMESTAMP_NTZ to the second."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    }
    return to_json(struct(*fields), options)
