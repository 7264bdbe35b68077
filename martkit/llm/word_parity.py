"""Prune candidate pairs within a bucket using a bitmap filter, without reading the texts.

Each word occurrence flips one bit of the text's ``parity`` bitmap, which uses a few bits per word.
Repeats of a word count as distinct. Shared occurrences cancel under XOR, so the Hamming distance
between two bitmaps is at most the size of the symmetric difference of the texts' word multisets.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

from martkit.llm.arrays import (
    to_flat_bytes,
    ranges_to_indices,
    find_run_boundaries,
    sum_segments,
    rebatch_by_key,
)
from martkit.llm.order_minhash import OrderMinHash
from martkit.llm.workers import (
    BATCH_BYTES,
    Columns,
    sizes_to_offsets,
    split_ranges_by_size,
    map_partitions,
)

_BLOCK_DTYPE = np.dtype(np.uint64)
_BLOCKS_PER_BATCH = 2**18


def find_candidate_pairs(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each candidate ``node`` and ``other_node`` pair with overlapping ``buckets``, once.

    ``texts`` must also have ``length``, ``parity`` and ``component`` columns. Pairs within the same
    component are skipped. A single task processes each bucket, so bucket sizes must be bounded.
    """

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket", "parity", BATCH_BYTES):
            nodes = batch["node"]
            shares_earlier_bucket = _make_overlap_predicate(batch["earlier"])
            for shorter, longer in _iter_candidate_rows(batch, method):
                is_new = ~shares_earlier_bucket(shorter, longer)
                yield {
                    "node": nodes.take(longer[is_new]),
                    "other_node": nodes.take(shorter[is_new]),
                }

    members = (
        texts.withColumn("buckets", sort_array("buckets"))
        .selectExpr("*", "posexplode(buckets) AS (place, bucket)")
        .withColumn("earlier", F.slice("buckets", 1, "place"))
        .select("bucket", "node", "component", "length", "parity", "earlier")
    )
    sorted_members = members.repartition("bucket").sortWithinPartitions(
        "bucket", "length", "node"
    )
    return map_partitions(
        sorted_members, compare_buckets, "node binary, other_node binary"
    )


def _make_overlap_predicate(
    lists: pa.ListArray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a vectorized predicate that checks whether the ``lists`` of two rows intersect."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    starts = offsets - offsets[0]
    codes = lists.flatten().dictionary_encode().indices.to_numpy()
    sorted_keys = np.sort(np.repeat(np.arange(len(lists)), sizes) * len(codes) + codes)

    def has_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_codes = codes[ranges_to_indices(starts[left], sizes[left])]
        lookup_keys = np.repeat(right, sizes[left]) * len(codes) + left_codes
        is_found = (
            sorted_keys.take(sorted_keys.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        return sum_segments(is_found, sizes_to_offsets(sizes[left])) > 0

    return has_overlap


def _iter_candidate_rows(
    batch: pa.RecordBatch, method: OrderMinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (shorter, longer) row indices of text pairs that pass the bitmap filter."""
    lengths = batch["length"].to_numpy()
    max_edits = method.max_edits(lengths)
    components = batch["component"].dictionary_encode().indices.to_numpy()
    bucket_offsets = find_run_boundaries(batch["bucket"].to_numpy())
    # Shift each bucket's lengths into a disjoint range so one binary search covers all buckets.
    shifts = np.repeat(bucket_offsets[:-1], np.diff(bucket_offsets)) * (
        lengths.max() + 1
    )
    stops = (shifts + lengths - max_edits).searchsorted(shifts + lengths, "right")
    n_candidates = stops - np.arange(len(batch)) - 1

    widths = np.diff(to_flat_bytes(batch["parity"])[1]) // _BLOCK_DTYPE.itemsize
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        parities = _fold_parities(batch["parity"], widths, width)
        for start, stop in split_ranges_by_size(
            n_candidates[rows] * width, _BLOCKS_PER_BATCH
        ):
            chunk = rows[start:stop]
            shorter = np.repeat(chunk, n_candidates[chunk])
            longer = ranges_to_indices(chunk + 1, n_candidates[chunk])
            is_cross_component = components[shorter] != components[longer]
            shorter = shorter[is_cross_component]
            longer = longer[is_cross_component]
            hamming_distances = np.bitwise_count(
                parities[shorter] ^ parities[longer]
            ).sum(axis=1)
            # A substitution flips at most two bits; each extra word in the longer text flips one.
            is_candidate = hamming_distances <= 2 * max_edits[longer] - (
                lengths[longer] - lengths[shorter]
            )
            if is_candidate.any():
                yield shorter[is_candidate], longer[is_candidate]


def _fold_parities(parities: pa.Array, widths: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold each parity bitmap to ``width`` blocks. Narrower bitmaps are returned as zeros."""
    folded = np.zeros((len(parities), width), _BLOCK_DTYPE)
    is_wide_enough = widths >= width
    data, offsets = to_flat_bytes(parities.filter(is_wide_enough))
    starts = offsets[:-1] // (width * _BLOCK_DTYPE.itemsize)
    folded[is_wide_enough] = np.bitwise_xor.reduceat(
        data.view(_BLOCK_DTYPE).reshape(-1, width), starts
    )
    return folded
