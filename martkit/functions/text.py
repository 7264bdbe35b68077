"""Normalization, matching and tokenization of free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    split_part,
    substr,
    transform,
    trim,
    upper,
)

from martkit.functions.columns import ColumnOrName, to_column

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
_SEPARATORS = r"[^\p{L}\p{Nd}]+"


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return lower(trim(text))


def normalize_place_name(text: ColumnOrName) -> Column:
    """Normalize whitespace around commas and capitalize each word."""
    words = split(trim(regexp_replace(text, r"\s*,\s*", ", ")), " ")
    return array_join(transform(words, _capitalize), " ")


def _capitalize(word: Column) -> Column:
    """Capitalize a word. Unlike ``initcap``, this uses uppercase, not title case, for digraphs."""
    return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))


def get_delimited_field(
    text: ColumnOrName, position: int, separator: str = ","
) -> Column:
    """Return the trimmed field at the 1-based ``position``, or '' if it is out of range."""
    return trim(split_part(text, lit(separator), lit(position)))


def split_distinct_items(text: ColumnOrName, separator: str = ",") -> Column:
    """Split a delimited string into distinct, trimmed, lowercase, non-empty items."""
    items = transform(split(text, re.escape(separator)), folded)
    return array_distinct(array_remove(items, ""))


def extract_first_integer(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Return the integer from the first pattern that captures one, or null if none do."""
    return coalesce(
        *(regexp_extract(text, pattern, 1).try_cast("int") for pattern in patterns)
    )


def contains_any_word(text: ColumnOrName, words: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of ``words`` as a whole word, ignoring case."""
    alternatives = "|".join(re.escape(word) for word in words)
    return to_column(text).rlike(
        f"(?i)(?<!{_WORD_CHARACTER})(?:{alternatives})(?!{_WORD_CHARACTER})"
    )


def terms(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving their order.

    Separators are replaced first, because lowercasing can add combining marks that would split a
    word.
    """
    normalized = lower(regexp_replace(text, _SEPARATORS, " "))
    return array_remove(split(normalized, " "), "")
