"""Runs, ranges and regrouped batches, for the array work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.llm.workers import sizes_to_offsets, split_ranges_by_size


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings or binary values as one array of bytes, with the bounds between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the places at which any of the ``keys`` changes, with both ends."""
    is_bound = np.zeros(len(keys[0]) + 1, bool)
    is_bound[[0, -1]] = True
    for key in keys:
        is_bound[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_bound)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Add up the ``values`` between each two neighbouring ``bounds``."""
    return np.diff(sizes_to_offsets(values)[bounds])


def ranges_to_indices(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """List all places of the ranges that have these ``starts`` and ``sizes``."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def split_into_chunks(
    sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut items into parts of at most ``limit``. Returns each part's item, offset and size."""
    parts = -(-sizes // limit)
    item = np.repeat(np.arange(len(sizes)), parts)
    offset = ranges_to_indices(0, parts) * limit
    return item, offset, np.minimum(sizes[item] - offset, limit)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches until they hold ``pool_bytes``."""
    pool, size = [], 0
    for batch in batches:
        pool.append(batch)
        size += batch.nbytes
        if size >= pool_bytes:
            joined = pa.concat_batches(pool)
            pool = []
            size = 0
            yield joined
    if pool:
        yield pa.concat_batches(pool)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, sized_by: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut rows that are sorted by ``key`` into batches of about ``batch_bytes``, between keys."""
    unfinished = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        bounds = find_run_boundaries(batch[key].to_numpy())[:-1]
        sizes = sum_segments(pc.binary_length(batch[sized_by]).to_numpy(), bounds)
        for first, stop in split_ranges_by_size(sizes, batch_bytes):
            yield batch[bounds[first] : bounds[stop]]
        unfinished = [batch[bounds[-1] :]]
    yield from unfinished
