"""Tokenise batches of texts into numpy arrays and compute 64-bit hashes of words and n-grams.

Hashes depend only on content. Every task computes the same hash for the same words, so hashes
serve as global ids without a shared vocabulary.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martkit.llm.workers import sizes_to_offsets, to_binary_array

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [256**num_bytes - 1 for num_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)
# Longer words are rare, so hashing them individually is cheaper than more passes over the batch.
_SHORT_WORD_BYTES = 4 * _CHUNK_BYTES


@dataclass(frozen=True)
class SegmentLayout:
    """The flattened layout of the segments (words or lines) in a batch of texts.

    Segment ``i`` belongs to text ``owner[i]``. Text ``t`` contains the segments from ``bounds[t]``
    (inclusive) to ``bounds[t + 1]`` (exclusive).
    """

    owner: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of segments in each text."""
        return np.diff(self.bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-segment values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` segments within a single text."""
        end_owner = self.owner[width - 1 :]
        return np.flatnonzero(self.owner[: len(end_owner)] == end_owner)


@dataclass(frozen=True)
class WordRanges(SegmentLayout):
    """Words stored as byte ranges: word ``i`` is ``data[edges[2 * i] : edges[2 * i + 1]]``.

    Avoids the dictionary encoding of ``EncodedSegments`` when words are only hashed and copied.
    """

    data: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        padded = [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * _CHUNK_BYTES]
        data = np.frombuffer(b" ".join(padded), np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        edges = np.flatnonzero(np.diff(is_space, prepend=True))
        bounds = np.searchsorted(
            edges[::2], 1 + sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        return cls(
            np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds, data, edges
        )

    def names(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash the words at ``indices`` from their length and content, in 8-byte chunks."""
        starts = self.edges[::2][indices]
        sizes = self.edges[1::2][indices] - starts
        hashes = hash_pairs(self._chunks(starts, sizes), sizes)
        pending = np.flatnonzero(sizes > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _SHORT_WORD_BYTES, _CHUNK_BYTES):
            remaining = sizes[pending] - offset
            hashes[pending] = hash_pairs(
                hashes[pending], self._chunks(starts[pending] + offset, remaining)
            )
            pending = pending[remaining > _CHUNK_BYTES]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] :][: sizes[index]]
            )
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        words_and_separators = to_binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(2 * indices).view(pa.large_string())

    def _chunks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to the first 8 bytes of each range as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=[1]
        )
        return strided_view[starts] & _PREFIX_MASKS.take(sizes, mode="clip")


@dataclass(frozen=True)
class EncodedSegments(SegmentLayout):
    """Dictionary-encoded words or lines: segment ``i`` is ``distinct[codes[i]]``."""

    distinct: pa.Array
    codes: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Self:
        """Split texts into words on ASCII whitespace."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> Self:
        """Split texts on line feeds, dropping blank lines."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, segment_lists: pa.Array) -> Self:
        encoded = segment_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        keep_mask = is_non_blank[codes]
        owner = pc.list_parent_indices(segment_lists).to_numpy()[keep_mask]
        bounds = sizes_to_offsets(np.bincount(owner, minlength=len(segment_lists)))
        return cls(owner, bounds, encoded.dictionary, codes[keep_mask])

    def total_of_distinct(self, values: pa.Array) -> np.ndarray:
        """Like ``total``, but with one value per dictionary entry."""
        return self.total(values.to_numpy(zero_copy_only=False)[self.codes])

    def names(self) -> np.ndarray:
        """Return the 64-bit hash of each segment."""
        distinct_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_bytes), np.uint64)[
            self.codes
        ]


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes or integers into a 64-bit hash."""
    mixed = left * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed += np.asarray(right).astype(np.uint64, copy=False)
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words by repeatedly combining shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def range_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
