"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [to_column(column).alias(name) for name, column in columns.items()]


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(column) for column in columns)


def first_matching_label(cases: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Spark inlines an expression into every filter that references it, unless it is exploded.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]
