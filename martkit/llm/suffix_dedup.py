"""Remove every long byte sequence that occurs more than once, by sorting the corpus's suffixes.

A suffix array of the whole corpus would be eight times its size. However, only buckets with
multiple suffixes need sorting, and each can be sorted independently:

1. Partition the suffixes into q-gram buckets, as fragments (``gram_buckets``). No text is shuffled
   yet.
2. Skip buckets whose q-gram occurs once. For the rest, fetch each distinct fragment once with its
   occurrence count, so even a passage found in a third of the corpus is sorted only once.
3. Repartition the fragments by bucket and refine their bucket pointers to the full width
   (``bucket_pointers``). Suffixes that still share a bucket start a repeat.
4. Process buckets that are too large for one task recursively, with a longer q-gram. At the full
   width a bucket contains one distinct string, so the recursion ends after a few levels.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    equal_null,
    struct,
    when,
    xxhash64,
)

from martkit.functions.columns import all_of
from martkit.llm.arrays import (
    to_flat_bytes,
    ranges_to_indices,
    find_run_boundaries,
    rebatch_by_key,
)
from martkit.llm.bucket_pointers import build_suffix_array
from martkit.llm.corpus import select_id_and_text, unique_column_name, text_or_empty
from martkit.llm.gram_buckets import iter_fragments
from martkit.llm.steps import checkpoint_to_parquet
from martkit.llm.workers import (
    BATCH_BYTES,
    Columns,
    sizes_to_offsets,
    to_binary_array,
    split_ranges_by_size,
    map_batches,
    map_partitions,
)
from martkit.operators.joins import lookup_join

MIN_REPEAT_BYTES = 400
MAX_BUCKET_BYTES = 2 * 1024**2

_SORT_BATCH_BYTES = 128 * 1024
# Each recursion level divides the slack (a window's bytes outside the q-gram) by this factor.
_SLACK_DIVISOR = 8

# Texts are keyed by id and hash. Fragments are keyed by the two halves of their 128-bit hash, and
# become the input texts of the next recursion level.
_TEXT = ("text_id", "text_hash")
_FRAGMENT = ("fragment_id", "fragment_hash")
_LOCATION_SCHEMA = """text_id bigint, text_hash bigint, start int, size int, bucket bigint, anchors int,
    copies bigint, fragment_id bigint, fragment_hash bigint"""
_FRAGMENT_SCHEMA = """bucket bigint, fragment_id bigint, fragment_hash bigint, copies bigint, size int,
    data binary"""
_REPEAT_SCHEMA = "fragment_id bigint, fragment_hash bigint, offset int, length int"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, n_removed bigint,
    removed array<struct<start: bigint, stop: bigint>>, kept binary"""


def remove_repeated_bytes(
    documents: DataFrame,
    width: int = MIN_REPEAT_BYTES,
    *,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every window of ``width`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within one text. Windows never
    span two texts. Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, the maximal
    ``removed`` byte ranges and the ``kept`` bytes, as binary since a range may split a character.

    Nothing is removed from texts under ``width`` bytes, including null and empty ones. Every row
    counts separately regardless of its id, so duplicate rows are emptied. ``max_bucket_bytes``
    limits how much a task sorts at once and never affects the result.
    """
    texts, ranges = _get_texts_and_repeats(documents, width, max_bucket_bytes)
    return map_batches(
        lookup_join(texts, ranges, _TEXT),
        _remove_ranges_batch,
        _RESULT_SCHEMA,
        sized_by="data",
    )


def strip_repeated_text(
    documents: DataFrame, width: int = MIN_REPEAT_BYTES, *, joiner: str = "\n"
) -> DataFrame:
    """Remove repeats from the ``text`` column, preserving all rows and all other columns.

    Removes the same bytes as ``remove_repeated_bytes``, plus the rest of any partially removed
    character, since two partial characters could otherwise combine into a third. The remaining
    segments are joined with ``joiner``. Null texts and texts without repeats are unchanged, and a
    fully repeated text becomes empty.
    """
    _, ranges = _get_texts_and_repeats(documents, width, MAX_BUCKET_BYTES)
    temp_col_name = unique_column_name(documents, "_repeats")
    repeats_col = col(temp_col_name)
    join_keys = (col("doc_id").cast("bigint"), xxhash64(text_or_empty()))
    join_condition = all_of(
        equal_null(key, repeats_col[field])
        for key, field in zip(join_keys, _TEXT, strict=True)
    )
    with_repeats = documents.join(
        ranges.select(struct("*").alias(temp_col_name)), join_condition, "left"
    )

    @arrow_udf("string")
    def strip_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), repeats.to_pylist(), strict=True)
        joined = [
            spans and joiner.join(_get_uncovered_segments(text, spans))
            for text, spans in rows
        ]
        return pa.array(joined, pa.string())

    # Only texts with repeats are serialized to the Python worker.
    stripped_text = strip_repeats(
        when(repeats_col.isNotNull(), text_or_empty().cast("binary")),
        repeats_col["ranges"],
    )
    return with_repeats.withColumn(
        "text", coalesce(stripped_text, col("text").cast("string"))
    ).drop(temp_col_name)


def _get_uncovered_segments(text: bytes, ranges: list[dict[str, int]]) -> list[str]:
    """Decode the non-empty segments outside ``ranges``, dropping partial characters."""
    segments, cursor = [], 0
    for span in sorted(ranges, key=lambda span: span["start"]):
        segments.append(text[cursor : span["start"]])
        cursor = max(cursor, span["stop"])
    return list(
        filter(
            None,
            (segment.decode(errors="ignore") for segment in [*segments, text[cursor:]]),
        )
    )


def _get_texts_and_repeats(
    documents: DataFrame, width: int, max_bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all texts as bytes, and the possibly overlapping ``ranges`` of those with repeats."""
    if width < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = select_id_and_text(documents).selectExpr(
        "doc_id AS text_id",
        "xxhash64(text) AS text_hash",
        "1L AS copies",
        "binary(text) AS data",
    )
    repeats = _find_repeats(texts, width, width * 2 // 3, max_bucket_bytes)
    ranges = repeats.groupBy(*_TEXT).agg(
        collect_set(struct("start", "stop")).alias("ranges")
    )
    return texts, ranges


def _find_repeats(
    texts: DataFrame, width: int, slack: int, max_bucket_bytes: int
) -> DataFrame:
    """Return ranges from ``start`` to ``stop`` that together cover the texts' repeated windows."""
    locate = partial(_locate_fragments, gram=width - slack, width=width)
    locations = _filter_shared_buckets(
        checkpoint_to_parquet(map_partitions(texts, locate, _LOCATION_SCHEMA))
    )
    fragments = _fetch_distinct_fragments(texts, locations)
    bucket_sizes = fragments.groupBy("bucket").agg(F.sum("size").alias("total"))
    oversized_buckets = checkpoint_to_parquet(
        bucket_sizes.where(col("total") > max_bucket_bytes)
    )
    if not slack or oversized_buckets.isEmpty():
        repeats = _sort_buckets(fragments, width)
    else:
        key_renames = dict(zip(_FRAGMENT, _TEXT, strict=True))
        deferred = fragments.join(
            oversized_buckets, "bucket", "left_semi"
        ).withColumnsRenamed(key_renames)
        deferred = checkpoint_to_parquet(
            deferred.select(*texts.columns).hint("rebalance")
        )
        deferred_repeats = _find_repeats(
            deferred, width, slack // _SLACK_DIVISOR, max_bucket_bytes
        )
        repeats = _sort_buckets(
            fragments.join(oversized_buckets, "bucket", "left_anti"), width
        )
        repeats = repeats.union(
            deferred_repeats.selectExpr(*_TEXT, "start", "stop - start")
        )
    located_repeats = lookup_join(
        locations,
        checkpoint_to_parquet(repeats),
        _FRAGMENT,
        "inner",
        spread_by="text_id",
    )
    return located_repeats.selectExpr(
        *_TEXT, "start + offset AS start", "start + offset + length AS stop"
    )


def _filter_shared_buckets(locations: DataFrame) -> DataFrame:
    occurrences = F.sum(col("anchors") * col("copies")).alias("occurrences")
    shared_buckets = (
        locations.groupBy("bucket").agg(occurrences).where("occurrences > 1")
    )
    shared_locations = lookup_join(
        locations, shared_buckets, ["bucket"], "left_semi", spread_by="text_id"
    )
    return checkpoint_to_parquet(shared_locations.drop("anchors"))


def _fetch_distinct_fragments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Checkpoint the bytes of each distinct fragment, read from the first text that contains it."""
    request = struct("bucket", *_FRAGMENT, "copies", "size", "first.start")
    requests = (
        locations.groupBy("bucket", *_FRAGMENT, "size")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*_TEXT, "start")).alias("first"),
        )
        .groupBy(*(f"first.{name}" for name in _TEXT))
        .agg(collect_list(request).alias("requests"))
    )
    source_texts = lookup_join(texts.drop("copies"), requests, _TEXT, "inner")
    return checkpoint_to_parquet(
        map_partitions(source_texts, _extract_fragments, _FRAGMENT_SCHEMA)
    )


def _sort_buckets(fragments: DataFrame, width: int) -> DataFrame:
    partitioned = fragments.repartition("bucket").sortWithinPartitions(
        "bucket", *_FRAGMENT
    )
    return map_partitions(
        partitioned, partial(_find_shared_suffixes, width=width), _REPEAT_SCHEMA
    )


def _locate_fragments(
    batches: Iterator[pa.RecordBatch], gram: int, width: int
) -> Iterator[Columns]:
    for batch in batches:
        data, bounds = to_flat_bytes(batch["data"])
        for fragments in iter_fragments(data, bounds, gram, width):
            sizes = fragments.windows + width - 1
            contents = _slice_buffer(
                data, bounds[fragments.text] + fragments.start, sizes
            )
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, contents)), np.int64
            )
            yield {
                **{
                    name: batch[name].take(fragments.text)
                    for name in (*_TEXT, "copies")
                },
                "start": fragments.start,
                "size": sizes,
                "bucket": fragments.bucket,
                "anchors": fragments.anchors,
                "fragment_id": hashes[0::2],
                "fragment_hash": hashes[1::2],
            }


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        data, bounds = to_flat_bytes(batch["data"])
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        row_idx = pc.list_parent_indices(batch["requests"]).to_numpy()
        starts = bounds[row_idx] + requests["start"].to_numpy()
        sizes = requests["size"].to_numpy()
        for start, stop in split_ranges_by_size(sizes, BATCH_BYTES):
            contents = _slice_buffer(data, starts[start:stop], sizes[start:stop])
            request_batch = requests[start:stop]
            yield {
                **{name: request_batch[name] for name in request_batch.schema.names},
                "data": contents,
            }


def _slice_buffer(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> list[memoryview]:
    view = data.data
    ranges = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    return [view[start:stop] for start, stop in ranges]


def _find_shared_suffixes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Sort the suffixes of complete buckets and yield the byte ranges of repeated windows."""
    for batch in rebatch_by_key(
        map(_deduplicate_fragments, batches), "bucket", "data", _SORT_BATCH_BYTES
    ):
        batch = _deduplicate_fragments(batch)
        data, bounds = to_flat_bytes(batch["data"])
        window_counts = np.diff(bounds) - width + 1
        fragment_idx = np.repeat(np.arange(len(batch)), window_counts)
        starts = ranges_to_indices(bounds[:-1], window_counts)
        pointers = build_suffix_array(data, width)[1][starts]
        is_shared = (
            np.bincount(pointers, batch["copies"].to_numpy()[fragment_idx])[pointers]
            > 1
        )
        run_bounds = find_run_boundaries(fragment_idx, is_shared)
        is_repeat = is_shared[run_bounds[:-1]]
        run_starts = run_bounds[:-1][is_repeat]
        yield {
            **{name: batch[name].take(fragment_idx[run_starts]) for name in _FRAGMENT},
            "offset": starts[run_starts] - bounds[fragment_idx[run_starts]],
            "length": np.diff(run_bounds)[is_repeat] + width - 1,
        }


def _deduplicate_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Drop consecutive duplicate fragments, which come from exact duplicate input rows."""
    return fragments.take(
        find_run_boundaries(*(fragments[name].to_numpy() for name in _FRAGMENT))[:-1]
    )


def _remove_ranges_batch(batch: pa.RecordBatch) -> Columns:
    data, bounds = to_flat_bytes(batch["data"])
    row_idx, starts, stops = _merge_ranges(batch["ranges"], bounds)
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [len(data)]])
    remaining_bytes = np.frombuffer(
        b"".join(_slice_buffer(data, edges[::2], np.diff(edges)[::2])), np.uint8
    )
    range_bounds = np.searchsorted(row_idx, np.arange(len(bounds)))
    cumulative_removed = sizes_to_offsets(stops - starts)[range_bounds]
    removed = pa.StructArray.from_arrays(
        [starts - bounds[row_idx], stops - bounds[row_idx]], ["start", "stop"]
    )
    return {
        "doc_id": batch["text_id"],
        "n_bytes": np.diff(bounds),
        "n_removed": np.diff(cumulative_removed),
        "removed": pa.ListArray.from_arrays(range_bounds.astype(np.int32), removed),
        "kept": to_binary_array(remaining_bytes, bounds - cumulative_removed),
    }


def _merge_ranges(ranges: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge each text's overlapping or adjacent ranges.

    Returns their row indices, and their start and stop offsets within the batch.
    """
    row_idx = pc.list_parent_indices(ranges).to_numpy()
    flat_ranges = ranges.flatten()
    starts, stops = (
        bounds[row_idx] + flat_ranges.field(name).to_numpy()
        for name in ("start", "stop")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    group_ids = np.cumsum(starts > np.roll(max_stops, 1))
    run_bounds = find_run_boundaries(row_idx, group_ids)
    return (
        row_idx[run_bounds[:-1]],
        starts[run_bounds[:-1]],
        max_stops[run_bounds[1:] - 1],
    )
