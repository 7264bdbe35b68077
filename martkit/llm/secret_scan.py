"""Detect and redact credentials using built-in Spark functions, without a shuffle.

Three regexes match secrets with a known format. Any other long token is scored by the Markov chains
in ``randomness`` and flagged if it is far more likely to be a random string than an identifier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from martkit.functions.columns import with_pushdown_barrier, bind_once
from martkit.llm.corpus import select_id_and_text, text_or_empty
from martkit.llm.randomness import RandomnessModel
from martkit.llm.spans import running_max_end, redact, regex_matches

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"
# In nats: a token must be about 20,000 times more likely under the random-string model.
MIN_LOG_RATIO = 10.0

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}+"
_HEX_PATTERN = r"[0-9a-f]{24,}+"
# UUIDs are random but count as identifiers unless a credential keyword closely precedes them.
_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_KEYWORD_LOOKBEHIND = "(?<=(?i:key|token|secret|passw|auth|bearer|credential).{0,24})"
# Sixteen or more key characters, not all digits, that are not part of a word in another script.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9+/_-])(?=[\w+/-]{16})"
    rf"(?:(?![\w+/-]*?{_UUID_PATTERN})|{_KEYWORD_LOOKBEHIND})"
    r"[0-9+/_-]*+[\w+/-]++(?!\p{L})"
)


def secret_spans(text: Column, model: RandomnessModel, min_log_ratio: float) -> Column:
    """Return secret spans sorted by ``start`` then ``kind``, each with ``end`` and ``value_start``.

    An assignment span includes the variable name; its value begins at ``value_start``. Spans from
    the model are dropped if a regex match already covers them.
    """

    def to_spans(
        kind: str, matches: Column, extract_value=lambda matched_text: matched_text
    ) -> Column:
        return transform(
            matches,
            lambda match: struct(
                match.start.alias("start"),
                lit((*PATTERN_KINDS, MODEL_KIND).index(kind)).alias("order"),
                lit(kind).alias("kind"),
                match.end.alias("end"),
                (match.end - length(extract_value(match.found))).alias("value_start"),
            ),
        )

    def extract_assigned_value(matched_text: Column) -> Column:
        return regexp_extract(matched_text, _ASSIGNMENT_PATTERN, 2)

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        filtered = F.filter(
            spans, lambda span, i: (span.kind != MODEL_KIND) | (span.end > max_ends[i])
        )
        return transform(filtered, lambda span: span.dropFields("order"))

    assignments = F.filter(
        regex_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: length(extract_assigned_value(match.found))
        >= _MIN_ASSIGNED_CHARS,
    )
    random_tokens = F.filter(
        regex_matches(text, _CANDIDATE_PATTERN),
        lambda match: model.score(match.found) >= min_log_ratio,
    )
    all_spans = concat(
        to_spans("assign", assignments, extract_assigned_value),
        to_spans("access", regex_matches(text, _ACCESS_KEY_PATTERN)),
        to_spans("hex", regex_matches(text, _HEX_PATTERN)),
        to_spans(MODEL_KIND, random_tokens),
    )
    return bind_once(
        sort_array(all_spans),
        lambda spans: bind_once(
            running_max_end(spans), lambda max_ends: drop_covered_spans(spans, max_ends)
        ),
    )


def find_secrets(
    documents: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``. Null or empty text has no spans."""
    spans = secret_spans(col("text"), model, min_log_ratio)
    return select_id_and_text(documents).select(
        "doc_id", with_pushdown_barrier(spans).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Replace each secret value with ``[SECRET]``. All rows are kept, and null text stays null."""
    value_spans = transform(
        secret_spans(text_or_empty(), model, min_log_ratio),
        lambda span: span.withField("start", span.value_start).withField(
            "kind", lit("secret")
        ),
    )
    return documents.withColumn("text", redact(col("text"), value_spans))
