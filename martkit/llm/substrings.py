"""Remove passages that already occur in an earlier document, detected by recompression.

Shuffling every window would move several times the corpus size. Three stages shuffle less:

1. Find candidates. Each text is recompressed, and each run of windows emits one anchor hash.
   Spark groups by anchor hash. Only windows whose anchor hash is not unique can be duplicates.
2. Verify. Candidate windows emit their full hash along with the anchor hash, and Spark finds the
   first document for each pair. A false match would require a 96-bit hash collision.
3. Remove. Each document drops the words of the windows that occur in an earlier document.

Each batch resolves its own duplicates locally and emits each hash only once. To avoid skew, hot
keys are detected in a sample of the texts and broadcast with a document that contains them.
Occurrences resolved by that lookup are salted instead of being shuffled to their key's partition.
The result does not depend on the sample.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    equal_null,
    expr,
    isnotnull,
    when,
    xxhash64,
)

from martkit.llm.corpus import select_id_and_text, variant
from martkit.llm.recompression import compute_anchor_hashes
from martkit.llm.steps import checkpoint_to_parquet
from martkit.llm.words import WordRanges, range_coverage_mask, hash_pairs, hash_windows
from martkit.llm.workers import Columns, sizes_to_offsets, map_batches
from martkit.operators.joins import lookup_join
from martkit.plans.lineage import materialise_and_measure

WINDOW_WORDS = 13

# `stretch` packs a run of windows into one integer. From high to low bits: the first window's offset
# in the document, the window count, and a flag set if the batch already found them to be duplicates.
_OCCURRENCE_SCHEMA = "name bigint, doc_id bigint, variant int, stretch bigint"
_WINDOW_OCCURRENCE_SCHEMA = f"symbol int, {_OCCURRENCE_SCHEMA}"
_COUNT_BITS = 31
_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, stop: bigint>>, text string"""
_DOCUMENT_KEYS = ("doc_id", "variant")
_SAMPLED_SHARE = 1 / 256
# A hot key accounts for at least 1/N of the sample's duplicates, so at most N keys are broadcast.
_MAX_HOT_KEYS = 500_000


def remove_repeated_passages(
    documents: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within one document are kept. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` word ranges and the remaining ``text``, joined by single spaces.

    Nothing is removed from texts under ``width`` words, including null and empty ones. Rows that
    share an id are not deduplicated against each other, and null ids sort last.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(documents).withColumn("variant", variant())

    def emit_anchors(df: DataFrame) -> DataFrame:
        return map_batches(
            df, partial(_emit_symbol_occurrences, width=width), _OCCURRENCE_SCHEMA
        )

    def emit_windows(df: DataFrame) -> DataFrame:
        candidate_texts = lookup_join(df, candidates, _DOCUMENT_KEYS, "inner")
        return map_batches(
            candidate_texts,
            partial(_emit_window_occurrences, width=width),
            _WINDOW_OCCURRENCE_SCHEMA,
        )

    is_shared = count("*").over(Window.partitionBy("name")) > 1
    candidates = _stretches(
        _salt_hot_keys(emit_anchors, texts, ["name"], isnotnull("seen")), is_shared
    )

    key_cols = ["name", "symbol"]
    is_first = equal_null("doc_id", F.min("doc_id").over(Window.partitionBy(*key_cols)))
    has_earlier_doc = expr("holder < doc_id OR doc_id IS NULL AND holder IS NOT NULL")
    duplicates = _stretches(
        _salt_hot_keys(emit_windows, texts, key_cols, has_earlier_doc), ~is_first
    )

    return map_batches(
        lookup_join(texts, duplicates, _DOCUMENT_KEYS),
        partial(_remove_passages_batch, width=width),
        _RESULT_SCHEMA,
    )


def _salt_hot_keys(
    emit_occurrences: Callable[[DataFrame], DataFrame],
    texts: DataFrame,
    name: list[str],
    is_resolved: Column,
) -> DataFrame:
    """Return the texts' occurrences, flagging and salting those resolved by the hot key lookup.

    ``name`` lists the key columns. ``is_resolved`` may reference ``seen``, the key's count in the
    sample, and ``holder``, its smallest sampled document id.
    """
    sampled = emit_occurrences(texts.sample(fraction=_SAMPLED_SHARE, seed=0)).groupBy(
        *name
    )
    sampled = sampled.agg(count("*").alias("seen"), F.min("doc_id").alias("holder"))
    repeated_keys, total = materialise_and_measure(
        sampled.where("seen > 2"), F.sum("seen")
    )
    hot_keys = repeated_keys.where(col("seen") * _MAX_HOT_KEYS >= (total or 0))
    occurrences = emit_occurrences(texts)
    salted_key = xxhash64(*occurrences.columns)
    return (
        occurrences.join(broadcast(hot_keys), name, "left")
        .withColumn("name", when(is_resolved, salted_key).otherwise(col("name")))
        .withColumn(
            "stretch", col("stretch").bitwiseOR(when(is_resolved, 1).otherwise(0))
        )
        .select(*occurrences.columns)
    )


def _stretches(reports: DataFrame, is_marked: Column) -> DataFrame:
    """Collect and checkpoint each document's window runs that are marked or already resolved."""
    is_resolved = col("stretch").bitwiseAND(1) == 1
    marked = (
        reports.withColumn("marked", is_resolved | is_marked)
        .where("marked")
        .groupBy(*_DOCUMENT_KEYS)
    )
    return checkpoint_to_parquet(marked.agg(collect_set("stretch").alias("stretches")))


def _emit_symbol_occurrences(batch: pa.RecordBatch, width: int) -> Columns:
    words = WordRanges.of(batch["text"])
    starts = words.window_starts(width)
    anchors = compute_anchor_hashes(words.names(), width)[starts]
    run_starts, counts = _group_runs(words, starts, anchors)
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    group_ids, is_first = _group(anchors)
    is_duplicate = ~is_first
    has_duplicates = np.bincount(group_ids)[group_ids[is_first]] > 1
    first_occurrences = _build_occurrences(
        batch,
        words,
        starts[is_first],
        counts[is_first],
        has_duplicates,
        anchors[is_first],
    )
    stops = starts + counts
    duplicate_starts = np.flatnonzero(
        range_coverage_mask(len(words.owner), starts[is_duplicate], stops[is_duplicate])
    )
    return _concat_columns(
        first_occurrences, _build_resolved_occurrences(batch, words, duplicate_starts)
    )


def _emit_window_occurrences(batch: pa.RecordBatch, width: int) -> Columns:
    batch = batch.sort_by("doc_id")
    words = WordRanges.of(batch["text"])
    starts = _get_marked_window_positions(batch, words)
    # Re-parse only the words in candidate windows; the windows' anchor hashes stay the same.
    is_candidate = range_coverage_mask(len(words.owner), starts, starts + width)
    word_hashes = words.names(is_candidate)
    positions = np.cumsum(is_candidate)[starts] - 1
    window_hashes = hash_windows(word_hashes, width)[positions]
    anchors = compute_anchor_hashes(word_hashes, width)[positions].astype(np.int32)

    group_ids, is_first = _group(window_hashes)
    row_idx = words.owner[starts]
    id_rank = pc.rank(batch["doc_id"], tiebreaker="dense").to_numpy()[row_idx]
    has_earlier_doc = id_rank > id_rank[is_first][group_ids]
    # Emit each distinct window once per text; exact duplicate rows share the result.
    text_key = batch["variant"].to_numpy().view(np.uint32)[row_idx]
    needs_lookup = ~has_earlier_doc & ~pd.Index(group_ids << 32 | text_key).duplicated()
    unresolved = _build_occurrences(
        batch, words, starts[needs_lookup], 1, False, window_hashes[needs_lookup]
    )
    resolved = _build_resolved_occurrences(batch, words, starts[has_earlier_doc])
    placeholder_anchors = np.zeros(len(resolved["name"]), np.int32)
    return {
        "symbol": np.concatenate([anchors[needs_lookup], placeholder_anchors]),
        **_concat_columns(unresolved, resolved),
    }


def _remove_passages_batch(batch: pa.RecordBatch, width: int) -> Columns:
    words = WordRanges.of(batch["text"])
    window_hashes = hash_windows(words.names(), width)
    starts = words.window_starts(width)
    marked = _get_marked_window_positions(batch, words)
    # Each distinct window was emitted once per text, so apply its result to all its occurrences.
    needs_check = np.repeat(
        np.diff(np.searchsorted(marked, words.bounds)) > 0, words.counts
    )
    needs_check[marked] = False
    starts = starts[needs_check[starts]]
    occurrences = pd.Index(hash_pairs(window_hashes[starts], words.owner[starts]))
    matches_marked = occurrences.isin(
        hash_pairs(window_hashes[marked], words.owner[marked])
    )
    starts = np.concatenate([marked, starts[matches_marked]])
    is_removed = range_coverage_mask(len(words.owner), starts, starts + width)
    n_removed = words.total(is_removed)

    removed = np.flatnonzero(is_removed)
    run_starts, counts = _group_runs(words, removed)
    row_idx = words.owner[removed[run_starts]]
    offsets = removed[run_starts] - words.bounds[row_idx]
    ranges = pa.StructArray.from_arrays([offsets, offsets + counts], ["start", "stop"])
    remaining_words = words.spellings(np.flatnonzero(~is_removed))
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": _to_list_array(np.bincount(row_idx, minlength=len(batch)), ranges),
        "text": pc.binary_join(
            _to_list_array(words.counts - n_removed, remaining_words),
            pa.scalar(" ", remaining_words.type),
        ),
    }


def _group(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the hashes in order of appearance. Return group ids and a first-occurrence mask."""
    group_ids = pd.factorize(names)[0]
    return group_ids, np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def _group_runs(
    words: WordRanges, positions: np.ndarray, *labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive ``positions``.

    A run stays within one text and has constant ``labels``.
    """
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = np.diff(positions) != 1
    for label in (words.owner[positions], *labels):
        is_run_start[1:] |= label[1:] != label[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(positions))


def _build_occurrences(
    batch: pa.RecordBatch,
    words: WordRanges,
    starts: np.ndarray,
    counts: np.ndarray | int,
    is_resolved: np.ndarray | bool,
    names: np.ndarray,
) -> Columns:
    row_idx = words.owner[starts]
    offsets = starts - words.bounds[row_idx]
    return {
        "name": pa.array(names.view(np.int64)),
        "doc_id": batch["doc_id"].take(row_idx),
        "variant": batch["variant"].take(row_idx),
        "stretch": pa.array((offsets << _COUNT_BITS | counts) << 1 | is_resolved),
    }


def _build_resolved_occurrences(
    batch: pa.RecordBatch, words: WordRanges, starts: np.ndarray
) -> Columns:
    """Build occurrences for resolved windows, with salted keys to spread them across partitions."""
    run_starts, counts = _group_runs(words, starts)
    starts = starts[run_starts]
    doc_ids = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)[words.owner[starts]]
    )
    return _build_occurrences(
        batch, words, starts, counts, True, hash_pairs(doc_ids, starts)
    )


def _concat_columns(first: Columns, second: Columns) -> Columns:
    return {name: pa.concat_arrays([first[name], second[name]]) for name in first}


def _get_marked_window_positions(
    batch: pa.RecordBatch, words: WordRanges
) -> np.ndarray:
    """Unpack the ``stretches`` column into window start positions within the batch."""
    packed_runs = batch["stretches"].flatten().to_numpy() >> 1
    row_idx = pc.list_parent_indices(batch["stretches"]).to_numpy()
    starts = words.bounds[row_idx] + (packed_runs >> _COUNT_BITS)
    stops = starts + (packed_runs & (1 << _COUNT_BITS) - 1)
    return np.flatnonzero(range_coverage_mask(len(words.owner), starts, stops))
