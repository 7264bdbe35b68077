"""Exact decimal aggregates, numeric binning and bit flags."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, try_divide, try_mod, when

from martkit.functions.columns import ColumnOrName, to_column, first_matching_label

_MAX_DECIMAL_PLACES = 6


def exact_sum(value: ColumnOrName) -> Column:
    """Sum integers as decimals to avoid overflow and order-dependent floating-point error."""
    return F.sum(to_column(value).cast("decimal(28,0)"))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide exactly and round half away from zero, returning null for a zero denominator.

    Decimal division rounds its result, which can push a quotient just below the midpoint onto it.
    Truncating the quotient one digit past ``places`` avoids this double rounding.
    """
    if not 0 <= places <= _MAX_DECIMAL_PLACES:
        raise ValueError(f"places must be from 0 to {_MAX_DECIMAL_PLACES}")
    scaled = to_column(numerator).cast("decimal(38,6)") * 10 ** (places + 1)
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(truncated, -1) / 10 ** (places + 1)


def rounded_mean(value: ColumnOrName, places: int) -> Column:
    """Compute the exact mean of an integer column, as a decimal rounded to ``places``."""
    return rounded_ratio(exact_sum(value), count(value), places)


def percentage(part: ColumnOrName, total: ColumnOrName, places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, as a decimal rounded to ``places``."""
    return rounded_ratio(to_column(part) * 100, total, places)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the mean of ``value`` weighted by ``weight``, ignoring rows with a null value."""
    value = to_column(value)
    weight = to_column(weight)
    weighted_sum = F.sum(value.cast("double") * weight)
    return try_divide(weighted_sum, F.sum(when(isnotnull(value), weight)))


@dataclass(frozen=True)
class Banding:
    """Labelled bands defined by ascending ``bounds``. Each band includes its lower bound."""

    bounds: Sequence[float]
    labels: Sequence[str]
    null_label: str | None = None

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("a banding needs one label more than it has bounds")

    def of(self, value: ColumnOrName) -> Column:
        """Return the label of the band that contains ``value``."""
        value = to_column(value)
        band = when(isnull(value), self.null_label)
        for bound, label in zip(self.bounds, self.labels[:-1], strict=True):
            band = band.when(value < bound, label)
        return band.otherwise(self.labels[-1])

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the banding as a temporary SQL function, which Spark inlines into queries."""
        cases = zip(self.bounds, self.labels[:-1], strict=True)
        when_clauses = " ".join(
            f"WHEN x < {bound} THEN {_quote_sql_string(label)}"
            for bound, label in cases
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x DOUBLE) RETURNS STRING "
            f"RETURN CASE WHEN x IS NULL THEN {_quote_sql_string(self.null_label)} {when_clauses} "
            f"ELSE {_quote_sql_string(self.labels[-1])} END"
        )


def _quote_sql_string(text: str | None) -> str:
    if text is None:
        return "NULL"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def within(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Return ``value`` if it is between ``lower`` and ``upper`` inclusive, otherwise null."""
    value = to_column(value)
    return when(value.between(lower, upper), value)


def clip_upper(value: ColumnOrName, upper: float | date) -> Column:
    """Cap ``value`` at ``upper``. Unlike ``least``, this preserves nulls."""
    value = to_column(value)
    return when(value > upper, upper).otherwise(value)


def pack_flags(*conditions: Column) -> Column:
    """Pack conditions into an integer bitmask, starting at bit 0. Null is treated as false."""
    return sum(when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(conditions))


def has_flags(flags: ColumnOrName, mask: int) -> Column:
    """Check whether every bit of ``mask`` is set."""
    return to_column(flags).bitwiseAND(mask) == mask


def narrowest_integer_type(min_value: Column, max_value: Column) -> Column:
    """Return the name of the smallest signed integer type that fits the range; null if unknown."""
    bit_widths = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
    limits = {name: 2 ** (bits - 1) for name, bits in bit_widths.items()}
    return first_matching_label(
        {
            name: (min_value >= -limit) & (max_value <= limit - 1)
            for name, limit in limits.items()
        }
    )
