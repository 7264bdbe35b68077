"""Detect and redact personal data (PII) across a corpus, without a shuffle.

Email and IPv4 addresses, card numbers and international phone numbers are detected by pattern.
Context keywords and checksums also identify spelled-out email addresses, handles, URL credentials,
national phone numbers, IBANs, account and social security numbers, and street addresses. See
``anchors.PII_TYPES``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from martkit.llm.anchors import find_pii_spans
from martkit.llm.corpus import text_or_empty
from martkit.llm.spans import redact
from martkit.llm.workers import configure_workers

PATTERN_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, with ``kind``, ``start`` and ``end``.

    Spans of the same kind never overlap, but spans of different kinds may. Null and empty texts
    have no spans. Duplicate rows are preserved.
    """
    return documents.select("doc_id", _spans(documents).alias("spans"))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII with a placeholder such as ``[EMAIL]``, preserving all rows and null texts."""
    return documents.withColumn("text", redact(col("text"), _spans(documents)))


def _spans(documents: DataFrame) -> Column:
    configure_workers(documents.sparkSession)
    return arrow_udf(_scan_texts, "array<struct<kind: string, start: int, end: int>>")(
        text_or_empty()
    )


def _scan_texts(texts: pa.Array) -> pa.Array:
    return pa.array((find_pii_spans(text.as_py()) for text in texts), _SPANS_TYPE)
