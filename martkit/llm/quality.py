"""Heuristic document quality filtering, backed by a table of metrics and failure bitmasks.

Scanning the text is expensive, so it is done once: the metrics table stores every metric and one
bit per failed rule. A policy is a mask over those bits. Evaluating another policy or running a
rule ablation reads only the metrics table.
"""

import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
    when,
)

from martkit.llm.corpus import filter_by_keys, select_id_and_text, variant
from martkit.llm.lexicon import ABUSIVE_WORDS
from martkit.llm.words import EncodedSegments, range_coverage_mask
from martkit.llm.workers import Columns, map_batches
from martkit.operators.joins import broadcast_if_small
from martkit.sources.files import create_scratch_folder

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_letter_words",
    "n_upper_words",
    "n_garbled_words",
    "n_abusive_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition per rule. Append only: stored metrics use each rule's position as its bit index.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letter_words < 75 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "garbled": "100 * n_garbled_words > 5 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "abusive": "n_abusive_words >= 2 AND 200 * n_abusive_words > n_words",
}
# Changes with any rule or threshold, so stored metrics identify the rule set that produced them.
RULES_VERSION = zlib.crc32(repr(RULES).encode())

_PHRASE_WORDS = 3
_SYMBOL = "[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦]\s"
_ELLIPSIS = r"(\.\.\.|…)\s*$"
_WORD_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(rule_bit(rule) for rule in set(self.rules))

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
FORMAT_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        *(
            "repeated_lines",
            "one_word_dominates",
            "short_words",
            "long_words",
            "many_symbols",
        ),
        *("few_letters", "shouting", "garbled", "bullet_list", "teasers"),
    ),
)
CURRENT_POLICY = QualityPolicy(3, (*FORMAT_POLICY.rules, "abusive"))


def rule_bit(rule: str) -> int:
    """Return the bit flag that marks a failure of ``rule``."""
    return 1 << list(RULES).index(rule)


def write_quality_metrics(
    documents: DataFrame,
    path: str | None = None,
    abusive_words: Iterable[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Compute metrics and rule failures per document, write them to Parquet and return them.

    Each row has ``doc_id``, ``variant`` (a hash of the text), the ``METRIC_COLUMNS``, ``failures``
    and ``rules_version``. Null or empty text gets 0 for every metric and fails only 'too_short'.
    Duplicate input rows are preserved. ``path`` defaults to a scratch folder.
    """
    spark = documents.sparkSession
    path = path or f"{create_scratch_folder(spark)}/ledger"
    schema = ", ".join(
        ["doc_id bigint, variant int", *(f"{name} bigint" for name in METRIC_COLUMNS)]
    )
    texts = select_id_and_text(documents).withColumn("variant", variant())
    failures_sql = " | ".join(
        f"if({condition}, {rule_bit(rule)}L, 0L)" for rule, condition in RULES.items()
    )
    compute_metrics = partial(
        _compute_batch_metrics,
        abusive=[word + suffix for word in abusive_words for suffix in ("", "s")],
    )
    rule_columns = {
        "failures": expr(failures_sql),
        "rules_version": lit(RULES_VERSION).cast("bigint"),
    }
    metrics = map_batches(texts, compute_metrics, schema).withColumns(rule_columns)
    metrics.write.parquet(path)
    return spark.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept``, ``policy_version`` and comma-separated ``failed_rules`` columns."""
    failed_rules = [
        when(col("failures").bitwiseAND(rule_bit(rule)) != 0, rule)
        for rule in policy.rules
    ]
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def ablations(metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Count the documents that pass the policy with and without each ``rule``.

    ``n_failed`` counts the documents that fail the rule, regardless of ``in_policy``. The metrics
    are pre-aggregated to one count per distinct bitmask.
    """

    def count_passing(mask: int) -> Column:
        passes = col("failures").bitwiseAND(mask) == 0
        return coalesce(F.sum(when(passes, col("count"))), lit(0))

    reports = (
        struct(
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("in_policy"),
            (count_passing(0) - count_passing(rule_bit(rule))).alias("n_failed"),
            count_passing(policy.mask | rule_bit(rule)).alias("kept_with"),
            count_passing(policy.mask & ~rule_bit(rule)).alias("kept_without"),
        )
        for rule in RULES
    )
    mask_counts = metrics.groupBy("failures").count()
    return mask_counts.agg(array(*reports).alias("reports")).select(inline("reports"))


def filter_by_policy(
    documents: DataFrame, metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Drop the documents that violate the policy according to ``metrics``."""
    rejected = broadcast_if_small(
        metrics.where(~policy.keeps()).select("doc_id", "variant")
    )
    join_keys = {"doc_id": col("doc_id"), "variant": variant()}
    return filter_by_keys(documents, rejected, join_keys, "left_anti")


def _compute_batch_metrics(batch: pa.RecordBatch, abusive: list[str]) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "variant": batch["variant"],
        **_compute_word_metrics(EncodedSegments.words(batch["text"]), abusive),
        **_compute_line_metrics(EncodedSegments.lines(batch["text"])),
    }


def _compute_word_metrics(
    words: EncodedSegments, abusive: list[str]
) -> Mapping[str, np.ndarray]:
    vocabulary = words.distinct
    sum_per_doc = words.total_of_distinct
    normalised = pc.utf8_lower(pc.ascii_trim(vocabulary, _WORD_PUNCTUATION))
    doc_word_codes = _factorize_pairs(words.owner, words.codes)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        top_word_counts, words.owner, np.bincount(doc_word_codes)[doc_word_codes]
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_doc(pc.utf8_length(vocabulary)),
        "n_symbols": sum_per_doc(pc.count_substring_regex(vocabulary, _SYMBOL)),
        "n_repeat_words": words.total(_repeated_phrase_mask(words, doc_word_codes)),
        "n_top_word": top_word_counts,
        "n_letter_words": sum_per_doc(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_doc(pc.utf8_is_upper(vocabulary)),
        "n_garbled_words": sum_per_doc(pc.match_substring(vocabulary, "\ufffd")),
        "n_abusive_words": sum_per_doc(
            pc.is_in(normalised, pa.array(abusive, normalised.type))
        ),
    }


def _compute_line_metrics(lines: EncodedSegments) -> Mapping[str, np.ndarray]:
    sum_per_doc = lines.total_of_distinct
    return {
        "n_lines": lines.counts,
        "n_dup_lines": lines.total(
            pd.Index(_factorize_pairs(lines.owner, lines.codes)).duplicated()
        ),
        "n_bullet_lines": sum_per_doc(
            pc.match_substring_regex(lines.distinct, _BULLET)
        ),
        "n_ellipsis_lines": sum_per_doc(
            pc.match_substring_regex(lines.distinct, _ELLIPSIS)
        ),
    }


def _repeated_phrase_mask(
    words: EncodedSegments, doc_word_codes: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within its document."""
    starts = words.window_starts(_PHRASE_WORDS)
    ngram_codes = doc_word_codes[starts]
    for offset in range(1, _PHRASE_WORDS):
        ngram_codes = _factorize_pairs(ngram_codes, words.codes[starts + offset])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    return range_coverage_mask(len(doc_word_codes), starts, starts + _PHRASE_WORDS)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based code to each distinct pair from two arrays of 32-bit integers."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]
