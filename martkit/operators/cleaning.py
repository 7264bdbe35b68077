"""Coerce loosely typed records to typed rows and record per-field validation errors."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lit,
    nvl2,
    trim,
)

from martkit.functions.columns import first_matching_label
from martkit.functions.parsing import normalize_nulls


@dataclass(frozen=True)
class FieldSpec:
    """A field's source string column and its parser. ``parse`` returns null for invalid input."""

    source: Column
    parse: Callable[[Column], Column] = lambda text: text
    default: Any = None
    required: bool = False


def coerce_records(df: DataFrame, fields: Mapping[str, FieldSpec]) -> DataFrame:
    """Add one typed column per field, plus an ``errors`` array listing every field that failed.

    Strings are trimmed first. Missing values take the field's default; unparseable ones stay null.
    """
    text_column_names = {name: f"_text_{name}" for name in fields}
    cleaned_columns = {
        text_column_names[name]: normalize_nulls(trim(field.source))
        for name, field in fields.items()
    }
    typed_columns, errors = {}, []
    for name, field in fields.items():
        text = col(text_column_names[name])
        typed_columns[name] = nvl2(text, field.parse(text), lit(field.default))
        error_conditions = {
            f"{name} is invalid": isnotnull(text) & isnull(name),
            f"{name} is missing": isnull(name) & lit(field.required),
        }
        errors.append(first_matching_label(error_conditions))
    typed_df = df.withColumns(cleaned_columns).withColumns(typed_columns)
    return typed_df.withColumn("errors", array_compact(array(*errors))).drop(
        *cleaned_columns
    )
