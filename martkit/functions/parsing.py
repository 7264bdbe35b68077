"""Strict string parsers. Malformed input yields null instead of raising an error."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
)

from martkit.functions.columns import ColumnOrName, to_column

# Strings that represent a missing value in source exports.
NULL_TOKENS = ("", "NULL", "N/A")

ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"

# Up to 18 digits always fit in a bigint.
_DIGITS_PATTERN = "[0-9]{1,18}"
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return ``text`` if the entire string matches ``pattern``, otherwise null."""
    text = to_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def normalize_nulls(text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace missing-value ``tokens`` with null."""
    text = to_column(text)
    return when(~text.isin(*tokens), text)


def parse_integer(text: ColumnOrName, signed: bool = False) -> Column:
    """Parse 1 to 18 digits as a bigint, allowing a leading minus sign if ``signed`` is true."""
    return full_match_or_null(
        text, f"-?{_DIGITS_PATTERN}" if signed else _DIGITS_PATTERN
    ).cast("bigint")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a number such as ``-81,250.75`` as a bigint, truncating the fractional part."""
    number = full_match_or_null(
        replace(text, lit(",")), rf"-?{_DIGITS_PATTERN}(?:\.[0-9]+)?"
    )
    return substring_index(number, ".", 1).cast("bigint")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return full_match_or_null(text, "(?i)true|false").cast("boolean")


def parse_date(text: ColumnOrName, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid, zero-padded date using the first of the numeric ``formats`` that matches."""
    candidates = []
    for date_format in formats:
        pattern = re.sub("[yMd]", "[0-9]", date_format.replace("yyyy", "(?!0000)yyyy"))
        candidates.append(try_to_date(full_match_or_null(text, pattern), date_format))
    return coalesce(*candidates)


def split_csv_line(line: ColumnOrName, width: int) -> Column:
    """Split a CSV line into an array of exactly ``width`` unquoted fields, or null if malformed.

    ``from_csv`` repairs unbalanced quotes and pads short lines, which hides truncated records.
    """
    valid_line = full_match_or_null(
        line, f"(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN})){{{width - 1}}}"
    )
    fields = regexp_extract_all(
        concat(valid_line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
