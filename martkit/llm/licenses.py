"""Detect licences using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so templates are compared with passages: any
contiguous run of words. Given ``a`` and ``b`` bigrams with ``shared`` in common, the coefficient is
``2 * shared / (a + b)``. Since ``shared`` cannot exceed either size, reaching a threshold ``t``
requires ``t / (2 - t) <= a / b <= (2 - t) / t``. This bound prunes the candidate templates for a
document and limits passage length, with no false negatives.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from martkit.llm.corpus import select_id_and_text
from martkit.llm.license_templates import TEMPLATES, LicenseTemplate
from martkit.llm.workers import Columns, map_batches

MIN_DICE = 0.8

_MATCHES_SCHEMA = (
    "array<struct<license: string, form: string, dice: double, start: int, end: int>>"
)
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_PUNCTUATION = re.compile(r"[^\w\s]*")
_CLAUSE_END = re.compile(r"[ \t]*(?:[^\w \t]|\Z)")
_NEGATION = r"(?:\b(?:not|never|neither|nor|no longer)|n['’]t)\b"
# Matches a negation at most two words before the end of the search range.
_PRECEDING_NEGATION = re.compile(rf"(?i){_NEGATION}[*_ ]+(?:\w+ +){{0,2}}\Z")
_NEGATION_LOOKBACK_CHARS = 60
# Spelling variants that do not change a licence's meaning.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "recognise": "recognize",
    "owner": "holder",
    "https": "http",
    "v": "version",
    **{f"{major}.0": str(major) for major in range(10)},
}
_EPSILON = 1e-9


class LicenseMatch(NamedTuple):
    """A passage that matches a licence template, with offsets in code points."""

    license: str
    form: str
    dice: float
    start: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``matches``, and the best match's ``license`` and ``dice``.

    Matches do not overlap and are sorted by descending score, so a full licence outranks a line
    within it. Null, empty and licence-free texts have no matches and a null ``license``. Duplicate
    rows are preserved. No shuffle is needed; the templates are serialised with the tasks.
    """
    scan_fn = partial(_scan_batch, index=TemplateIndex(templates, min_dice))
    best_match = get("matches", 0)
    matches_df = map_batches(
        select_id_and_text(documents),
        scan_fn,
        f"doc_id bigint, matches {_MATCHES_SCHEMA}",
    )
    return matches_df.withColumns(
        {"license": best_match.license, "dice": best_match.dice}
    )


def _scan_batch(batch: pa.RecordBatch, index: "TemplateIndex") -> Columns:
    matches = [index.find(text) for text in batch["text"].to_pylist()]
    return {"doc_id": batch["doc_id"], "matches": matches}


def normalise_words(text: str) -> list[str]:
    """Tokenise into canonical lowercase words, dropping punctuation, comment markers and layout."""
    words = _WORD.findall(text.lower())
    return list(map(_CANONICAL_SPELLINGS.get, words, words))


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _is_asserted(text: str, start: int, end: int, form: str) -> bool:
    """Check that a statement or claim is not negated, and that a claim ends its clause."""
    if form not in ("statement", "claim"):
        return True
    is_negated = _PRECEDING_NEGATION.search(
        text, max(0, start - _NEGATION_LOOKBACK_CHARS), start
    )
    if is_negated or re.search(_NEGATION, text[start:end], re.IGNORECASE):
        return False
    return form != "claim" or bool(_CLAUSE_END.match(text, end))


class TemplateIndex:
    """Licence templates indexed as a bigram-by-template count matrix."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float):
        bigram_counts = [
            Counter(pairwise(normalise_words(template.wording)))
            for template in templates
        ]
        if not 0 < min_dice <= 1 or not all(bigram_counts):
            raise ValueError(
                "templates need two words, and the threshold must be in (0, 1]"
            )
        self._templates = templates
        self._min_dice = min_dice - _EPSILON
        self._min_ratio = self._min_dice / (2 - self._min_dice)
        self._required = [
            [_join_padded(normalise_words(phrase)) for phrase in template.required]
            for template in templates
        ]
        # Bigram ids start at 1; 0 is reserved for out-of-vocabulary bigrams.
        self._numbers = {
            bigram: n for n, bigram in enumerate(sorted(set().union(*bigram_counts)), 1)
        }
        self._counts = np.zeros((len(self._numbers) + 1, len(bigram_counts)), np.int32)
        for template_idx, counts in enumerate(bigram_counts):
            self._counts[[self._numbers[bigram] for bigram in counts], template_idx] = (
                list(counts.values())
            )
        self._sizes = self._counts.sum(axis=0)

    def find(self, text: str) -> list[LicenseMatch]:
        """Return the best non-overlapping matches in descending score order."""
        covered, selected = bytearray(len(text)), []
        for _, match in sorted(self.passages(text), key=lambda scored: -scored[0]):
            if covered.find(1, match.start, match.end) < 0:
                covered[match.start : match.end] = b"\x01" * (match.end - match.start)
                selected.append(match)
        return selected

    def passages(self, text: str) -> Iterator[tuple[float, LicenseMatch]]:
        """Yield ``(score, match)`` for each template's best match at each start position.

        The score is the shared bigram count times the Dice coefficient. A match always starts with
        a shared bigram.
        """
        bigram_counts = Counter(
            filter(None, map(self._numbers.get, pairwise(normalise_words(text))))
        )
        counts = np.array(list(bigram_counts.values()), np.int32).reshape(-1, 1)
        shared = np.minimum(self._counts[list(bigram_counts)], counts).sum(axis=0)
        candidates = np.flatnonzero(shared >= self._min_ratio * self._sizes)
        if not len(candidates):
            return
        tokens = list(_WORD.finditer(text))
        words = [
            _CANONICAL_SPELLINGS.get(word := token[0].lower(), word) for token in tokens
        ]
        bigrams = np.array(
            [self._numbers.get(bigram, 0) for bigram in pairwise(words)], int
        )
        normalised_text = _join_padded(words)
        for template_idx in candidates:
            template, required = (
                self._templates[template_idx],
                self._required[template_idx],
            )
            if not all(phrase in normalised_text for phrase in required):
                continue
            for first, last, shared, dice in self._strongest_runs(
                bigrams, template_idx
            ):
                start = tokens[first].start()
                end = tokens[last].end()
                has_required = all(
                    phrase in _join_padded(words[first : last + 1])
                    for phrase in required
                )
                if has_required and _is_asserted(text, start, end, template.form):
                    end = _PUNCTUATION.match(text, end).end()
                    yield shared * dice, LicenseMatch(
                        template.license, template.form, dice, start, end
                    )

    def _strongest_runs(
        self, bigrams: np.ndarray, template_idx: int
    ) -> Iterator[tuple]:
        """Yield each match's first and last word index, shared bigram count and Dice score."""
        max_counts = self._counts[bigrams, template_idx]
        template_size = self._sizes[template_idx]
        positions = np.flatnonzero(max_counts)
        # If the template has a bigram k times, an occurrence counts as shared unless the passage
        # also contains the k-th previous occurrence.
        order = np.argsort(bigrams[positions], kind="stable")
        sorted_positions = positions[order]
        lag_idx = np.arange(len(positions)) - max_counts[sorted_positions]
        lag_positions = sorted_positions.take(lag_idx, mode="clip")
        kth_previous = np.empty(len(positions), int)
        is_same_bigram = (lag_idx >= 0) & (
            bigrams[lag_positions] == bigrams[sorted_positions]
        )
        kth_previous[order] = np.where(is_same_bigram, lag_positions, -1)

        stops = np.searchsorted(positions, positions + template_size / self._min_ratio)
        for start_idx in np.flatnonzero(
            stops - np.arange(len(positions)) >= self._min_ratio * template_size
        ):
            first = positions[start_idx]
            window = slice(start_idx, stops[start_idx])
            shared = np.cumsum(kth_previous[window] < first)
            dice = 2 * shared / (positions[window] - first + 1 + template_size)
            best = np.argmax(shared * dice * (dice >= self._min_dice))
            if dice[best] >= self._min_dice:
                yield first, positions[window][best] + 1, int(shared[best]), float(
                    dice[best]
                )
