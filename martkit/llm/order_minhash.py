"""Order MinHash (Marçais et al., 2019) over word shingles, computed per batch of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.alignment import is_within_edit_distance
from martkit.llm.words import EncodedSegments, hash_pairs, hash_windows
from martkit.llm.workers import sizes_to_offsets, to_binary_array

# Floating-point tolerance for products such as 0.8 * 35 that should be exact integers.
EPSILON = 1e-9
WORD_HASH_DTYPE = np.dtype(np.uint32)
BAG_BITS = 256

_FURTHER_SAMPLES, _BITS_PER_SAMPLE = 10, 3
_PARITY_BITS_PER_WORD, _MIN_PARITY_BITS = 4, 64
_RANKS_PER_BATCH = 1024**2
_MAX_RANK = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Sketches:
    """Sketches with one row per text: its ``length`` in words, plus a bucket and a path per band.

    A path is a sort key that packs additional samples, the first in the most significant bits.
    Sorting a bucket by path splits it as each additional sample would. ``bags`` are one-bit MinHash
    signatures that estimate the word overlap of two texts. ``parities`` give an upper bound on it.
    """

    length: np.ndarray
    buckets: np.ndarray
    paths: np.ndarray
    bags: np.ndarray
    parities: pa.Array


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is one minus the word-level edit distance of the lowercased texts, normalised by the
    length of the longer text.

    Each of the ``bands`` randomly permutes the occurrence-labelled shingles of ``shingle_words``
    words, takes the first ``samples`` and hashes them in text order. Two long texts almost always
    collide in some band when 10% of the words are changed at random, and 90% of the time at the
    threshold. Texts with no shingle in common never collide.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    samples: int = 2
    bands: int = 64

    def __post_init__(self):
        if (
            min(self.shingle_words, self.samples, self.bands) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "counts must be positive and the similarity above 0 and at most 1"
            )

    def sketch(self, texts: pa.Array) -> Sketches:
        """Compute each text's sketch. Texts shorter than a shingle are padded to one shingle."""
        words = EncodedSegments.words(pc.utf8_lower(texts))
        word_hashes = words.names()
        shingles, offsets = self._shingles(word_hashes, words.bounds)
        positions = _min_rank_positions(
            shingles, offsets, self.bands, self.samples + _FURTHER_SAMPLES
        )
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), (len(texts), 1))
        for sample_positions in np.sort(positions[: self.samples], axis=0):
            buckets = hash_pairs(buckets, shingles[sample_positions])
        paths = np.zeros(buckets.shape, np.uint64)
        for sample in range(self.samples, len(positions)):
            relative_order = (positions[:sample] < positions[sample]).sum(axis=0)
            sample_bits = (
                hash_pairs(shingles[positions[sample]], relative_order)
                >> 64 - _BITS_PER_SAMPLE
            )
            paths = paths << _BITS_PER_SAMPLE | sample_bits
        occurrence_hashes = hash_occurrences(word_hashes, words.bounds)
        signatures = _compute_bag_signatures(
            occurrence_hashes, words.bounds
        ), _compute_parity_signatures(occurrence_hashes, words.bounds)
        return Sketches(
            words.counts, buckets.view(np.int64), paths.astype(np.int32), *signatures
        )

    def max_bag_distance(self) -> int:
        """Return the 99th-percentile Hamming distance between bag signatures at the threshold."""
        mismatch_prob = (1 - self.similarity) / (2 - self.similarity)
        return math.ceil(
            BAG_BITS * mismatch_prob
            + 2.4 * math.sqrt(BAG_BITS * mismatch_prob * (1 - mismatch_prob))
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Run the exact similarity check on two word sequences, using banded alignment."""
        shorter, longer = sorted((left, right), key=len)
        max_edits = int(self.max_edits(len(longer)))
        num_unmatched = np.count_nonzero(np.isin(longer, shorter, invert=True))
        return bool(
            num_unmatched <= max_edits
            and is_within_edit_distance(shorter, longer, max_edits)
        )

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether enough words match at nearby positions. There are no false negatives.

        A word costs one edit unless it occurs in the other text within the alignment band.
        """
        shorter, longer = (
            words.astype(np.int64) << 31 for words in sorted((left, right), key=len)
        )
        max_edits = self.max_edits(len(longer))
        length_diff = len(longer) - len(shorter)
        if length_diff > max_edits:
            return False
        band_radius = (max_edits - length_diff) // 2
        positions = np.arange(len(longer))
        sorted_keys = np.sort(shorter + positions[: len(shorter)])
        start = sorted_keys.searchsorted(
            longer + np.maximum(positions - length_diff - band_radius, 0)
        )
        stop = sorted_keys.searchsorted(longer + positions + band_radius, "right")
        return bool(np.count_nonzero(start == stop) <= max_edits)

    def max_edits(self, length: int | np.ndarray) -> np.int64 | np.ndarray:
        """Return the maximum edit distance of similar texts, given the longer one's ``length``."""
        return np.int64((1 - self.similarity) * length + EPSILON)

    def _shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        padding = np.maximum(self.shingle_words - np.diff(offsets), 0)
        padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
        counts = np.diff(offsets) + padding - self.shingle_words + 1
        text_idx = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(len(text_idx)) + text_idx * (self.shingle_words - 1)
        return hash_windows(padded, self.shingle_words)[starts], sizes_to_offsets(
            counts
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words, for alignment, and the per-text offsets."""
    words = EncodedSegments.words(pc.utf8_lower(texts))
    return words.names().astype(WORD_HASH_DTYPE), words.bounds


def hash_occurrences(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle or word together with its occurrence index within its text."""
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = pd.Series(hash_pairs(items, text_idx))
    duplicates = keys[keys.duplicated()]
    occurrence_idx = np.zeros(len(items), np.int64)
    occurrence_idx[duplicates.index] = (
        duplicates.groupby(duplicates, sort=False).cumcount() + 1
    )
    return hash_pairs(items, occurrence_idx)


def _iter_permutation_ranks(
    occurrence_hashes: np.ndarray, offsets: np.ndarray, orders: int
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield a text index, a slice of the random permutations, and the item ranks under each."""
    keys = occurrence_hashes.astype(np.uint32)
    multipliers = (
        hash_pairs(np.arange(orders, dtype=np.uint64), 1).astype(np.uint32) | 1
    )
    for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
        if start < stop:
            chunk_size = max(1, _RANKS_PER_BATCH // (stop - start))
            for chunk_start in range(0, orders, chunk_size):
                chunk = slice(chunk_start, chunk_start + chunk_size)
                yield text_idx, chunk, np.multiply.outer(
                    multipliers[chunk], keys[start:stop]
                )


def _min_rank_positions(
    shingles: np.ndarray, offsets: np.ndarray, bands: int, count: int
) -> np.ndarray:
    """Return the positions of the ``count`` lowest-ranked shingles, by sample, text and band."""
    positions = np.empty((count, len(offsets) - 1, bands), np.int64)
    for text_idx, chunk, ranks in _iter_permutation_ranks(
        hash_occurrences(shingles, offsets), offsets, bands
    ):
        rows = np.arange(len(ranks))
        for sample in range(count):
            positions[sample, text_idx, chunk] = min_idx = ranks.argmin(axis=1)
            ranks[rows, min_idx] = _MAX_RANK
    return positions + offsets[:-1, None]


def _compute_bag_signatures(
    occurrence_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    min_hashes = np.zeros((len(offsets) - 1, BAG_BITS), np.uint32)
    for text_idx, chunk, ranks in _iter_permutation_ranks(
        occurrence_hashes, offsets, BAG_BITS
    ):
        min_hashes[text_idx, chunk] = ranks.min(axis=1)
    return np.packbits(np.bitwise_count(min_hashes) & 1, axis=1).view(np.int64)


def _compute_parity_signatures(
    occurrence_hashes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Toggle one bit per word occurrence. Widths are powers of two so signatures can be folded."""
    counts = np.diff(offsets)
    min_widths = np.maximum(counts * _PARITY_BITS_PER_WORD, _MIN_PARITY_BITS)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    starts = sizes_to_offsets(widths)
    bit_idx = occurrence_hashes.view(np.int64) & np.repeat(widths - 1, counts)
    bits = np.zeros(starts[-1], np.uint8)
    np.add.at(bits, np.repeat(starts[:-1], counts) + bit_idx, np.uint8(1))
    return to_binary_array(np.packbits(bits & 1), starts // 8)
