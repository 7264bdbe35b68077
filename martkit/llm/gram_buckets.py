"""Partition text windows into q-gram buckets so that identical windows share a bucket.

A window's bucket key is its minimizer: the q-gram with the smallest hash (Roberts et al., 2004).
Unlike the first q-gram, the minimizer rarely changes from one window to the next, so consecutive
windows can be shuffled together as a single text fragment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from martkit.llm.arrays import find_run_boundaries, sum_segments, split_into_chunks
from martkit.llm.words import hash_pairs
from martkit.llm.workers import sizes_to_offsets, split_ranges_by_size

# Texts of any length are processed in blocks that fit in the CPU cache.
_BLOCK_BYTES = 64 * 1024
_BYTE_HASHES = hash_pairs(np.arange(256, dtype=np.uint64), 1)
# An odd number with a long period modulo 2**64: the multiplier of Knuth's MMIX generator.
_HASH_BASE = 6364136223846793005


@dataclass(frozen=True)
class Fragments:
    """Runs of consecutive windows that share a ``bucket``, stored as parallel arrays.

    Each run has ``windows`` windows and begins at offset ``start`` of the text at index ``text``.
    ``anchors`` counts the occurrences of the run's minimizer. A run can only contain duplicate
    windows if it has more than one anchor.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    anchors: np.ndarray


def iter_fragments(
    data: np.ndarray, offsets: np.ndarray, gram: int, width: int
) -> Iterator[Fragments]:
    """Assign each ``width``-byte window of the texts delimited by ``offsets`` to one fragment.

    A fragment has at most ``width`` windows and depends only on its own text.
    """
    windows_per_text = np.maximum(np.diff(offsets) - width + 1, 0)
    text_ids, chunk_offsets, window_counts = split_into_chunks(
        windows_per_text, _BLOCK_BYTES
    )
    starts = offsets[text_ids] + chunk_offsets
    sizes = window_counts + width - 1
    for first, stop in split_ranges_by_size(sizes, _BLOCK_BYTES):
        block = np.concatenate(
            [data[starts[i] :][: sizes[i]] for i in range(first, stop)]
        )
        fragments = _fragment_block(
            block, sizes_to_offsets(sizes[first:stop]), gram, width
        )
        chunk_ids = first + fragments.text
        fragment_starts = chunk_offsets[chunk_ids] + fragments.start
        yield Fragments(
            text_ids[chunk_ids],
            fragment_starts,
            fragments.windows,
            fragments.bucket,
            fragments.anchors,
        )


def _fragment_block(
    data: np.ndarray, offsets: np.ndarray, gram: int, width: int
) -> Fragments:
    hashes = _hash_qgrams(data, gram)
    # Store each q-gram's position in the low bits so that ties resolve to the leftmost one.
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    ranks = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(ranks, width - gram + 1)

    splits = np.unique(
        np.concatenate(
            [find_run_boundaries(minimizers), offsets[:-1], offsets[1:] - width + 1]
        )
    )
    text_ids = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] + width <= offsets[text_ids + 1]
    text_ids = text_ids[in_bounds]
    starts = splits[:-1][in_bounds]
    window_counts = np.diff(splits)[in_bounds]
    buckets = hashes[minimizers[starts] & position_mask]

    run_bounds = find_run_boundaries(text_ids, buckets)
    run_ids, chunk_offsets, window_counts = split_into_chunks(
        sum_segments(window_counts, run_bounds), width
    )
    run_starts = run_bounds[run_ids]
    fragment_starts = starts[run_starts] + chunk_offsets - offsets[text_ids[run_starts]]
    return Fragments(
        text_ids[run_starts],
        fragment_starts,
        window_counts,
        buckets[run_starts].view(np.int64),
        np.diff(run_bounds)[run_ids],
    )


def _hash_qgrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``gram``-byte substring using prefix sums."""
    powers, inverse_powers = _hash_base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_HASHES.take(data) * powers[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[gram:] - prefix_sums[:-gram]) * inverse_powers[
        : len(prefix_sums) - gram
    ]


@lru_cache(maxsize=32)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
