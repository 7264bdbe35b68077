"""Spark expressions for text spans. Offsets are zero-based code points, and ends are exclusive.

No expression explodes or shuffles, and the cost is near linear even for text with many matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    floor,
    format_string,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from martkit.functions.columns import bind_once

_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine``.

    Appending to an array copies it, so this uses a Hillis-Steele scan, doubling the stride per pass.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(combine(totals[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return bind_once(values, scan)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return regex matches as ``start``, ``end`` and ``found``. Matches must not be empty."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = running(lengths, lambda acc, x: acc + x)
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(F.array()),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("found"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans before each span, followed by the overall maximum."""
    ends = concat(F.array(lit(0)), spans["end"])
    return running(ends, lambda acc, x: greatest(acc, x))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from ``start`` to ``end`` with its ``kind``, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Text without spans is returned unchanged.
    """

    def build_redacted_text(
        utf32_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            byte_start = start * _CODE_POINT_BYTES + 1
            n_bytes = (stop - start) * _CODE_POINT_BYTES
            return decode(
                concat(lit(_BYTE_ORDER_MARK), utf32_bytes.substr(byte_start, n_bytes)),
                "UTF-32",
            )

        def render_segment(span: Column, i: Column) -> Column:
            segment = format_string(
                "%s[%s]", slice_text(max_ends[i], span.start), upper(span.kind)
            )
            return when(span.start >= max_ends[i], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def replace_spans(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so a substring can be located without scanning the text.
        return bind_once(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda utf32_bytes: bind_once(
                running_max_end(sorted_spans),
                lambda max_ends: build_redacted_text(
                    utf32_bytes, sorted_spans, max_ends
                ),
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return bind_once(
        sort_array(sortable_spans),
        lambda sorted_spans: when(
            size(sorted_spans) > 0, replace_spans(sorted_spans)
        ).otherwise(text),
    )
