"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), to a given depth.

Suffixes are first bucketed by their leading q bytes, and each has a pointer to its bucket. A bucket
whose suffixes share a d-byte prefix is refined by sorting them on the pointers at offset d. The
pointers are updated in place, so each level of the recursion doubles the sorted prefix length.
A bucket needs no sorting if all of its sort keys are equal, as is typical inside a repeat.
"""

import numpy as np

from martkit.llm.arrays import find_run_boundaries

_GRAM_BYTES = 8


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted to ``depth`` bytes, and the bucket pointers.

    ``pointers[i]`` is the suffix array index at which the bucket of suffix ``i`` starts. Two
    suffixes of at least ``depth`` bytes share a bucket if and only if their first ``depth`` bytes
    are equal. Shorter suffixes are included, but their order is unspecified.
    """
    prefix_length = min(depth, _GRAM_BYTES)
    padded = np.concatenate([data, np.zeros(_GRAM_BYTES, np.uint8)])
    qgrams = np.ndarray(len(data), ">u8", padded, strides=[1]) >> 8 * (
        _GRAM_BYTES - prefix_length
    )
    buckets = _SuffixBuckets(len(data))
    buckets.split(np.arange(len(data)), qgrams)
    buckets.refine(prefix_length, depth)
    return buckets.suffixes, buckets.pointers


class _SuffixBuckets:
    """A partially sorted suffix array, with the bucket of each suffix and of each array index."""

    def __init__(self, size: int) -> None:
        self.suffixes = np.arange(size)
        self.pointers, self._bucket_at = np.zeros((2, size), np.int64)

    def refine(self, prefix_length: int, depth: int) -> None:
        """Refine buckets sorted to ``prefix_length`` bytes until they are sorted to ``depth``."""
        if prefix_length == depth:
            return
        # The last step overlaps the sorted prefix, so that no bytes beyond the depth are compared.
        offset = min(prefix_length, depth - prefix_length)
        bucket_ids = self._bucket_at
        sort_keys = self.pointers.take(self.suffixes + offset, mode="clip")
        mismatches = np.flatnonzero(
            (bucket_ids[1:] == bucket_ids[:-1]) & (sort_keys[1:] != sort_keys[:-1])
        )
        needs_split = np.zeros(len(bucket_ids), bool)
        needs_split[bucket_ids.take(mismatches)] = True
        indices = np.flatnonzero(needs_split.take(bucket_ids))
        self.split(
            indices,
            bucket_ids.take(indices) * len(bucket_ids) + sort_keys.take(indices),
        )
        self.refine(prefix_length + offset, depth)

    def split(self, indices: np.ndarray, keys: np.ndarray) -> None:
        """Sort the suffixes at ``indices`` by ``keys``, creating one bucket per distinct key."""
        order = np.argsort(keys)
        self.suffixes[indices] = sorted_suffixes = self.suffixes.take(
            indices.take(order)
        )
        boundaries = find_run_boundaries(keys.take(order))
        bucket_starts = np.repeat(indices.take(boundaries[:-1]), np.diff(boundaries))
        self.pointers[sorted_suffixes] = self._bucket_at[indices] = bucket_starts
