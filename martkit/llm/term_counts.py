"""Count terms per language and source using chunk factorization.

A chunk is a whitespace-delimited run of characters. Terms never span chunks, so a corpus factors
into chunk counts per document and terms per chunk:

1. Each task counts the chunks of each document and pre-aggregates them into partial counts.
2. Spark repartitions and sorts the partial counts by chunk. Each distinct chunk is tokenized once,
   and its partial counts are propagated to its terms.
3. Spark sums the partial counts of each term and counts its distinct documents.

A partial count has a count per source and lists the documents that contain the chunk or term
(``holders``). Once it reaches the minimum document frequency, the ids are no longer needed and the
list is left empty.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from martkit.llm.arrays import (
    to_flat_bytes,
    coalesce_batches,
    find_run_boundaries,
    sum_segments,
)
from martkit.llm.corpus import text_or_empty
from martkit.llm.steps import checkpoint_to_parquet
from martkit.llm.words import EncodedSegments
from martkit.llm.workers import (
    BATCH_BYTES,
    Columns,
    sizes_to_offsets,
    to_binary_array,
    split_ranges_by_size,
    map_partitions,
)

MIN_DOCUMENTS = 10

# Tasks pre-aggregate this much text at a time, so even the most frequent chunk is one row per batch.
_POOL_BYTES = 32 * 1024**2
_TALLY_POOL_BYTES = 8 * 1024**2
# A long chunk's partial counts are replicated for each of its terms, so merge in bounded slices.
_MERGED_ENTRIES = 1024**2

_PARTIAL_COUNT_FIELDS = (
    "holders array<bigint>, by_source array<struct<source: string, count: bigint>>"
)
_CHUNK_SCHEMA = f"lang string, chunk string, {_PARTIAL_COUNT_FIELDS}"
_TERM_SCHEMA = f"lang string, term string, occurrences bigint, documents int, {_PARTIAL_COUNT_FIELDS}"


def origin() -> list[Column]:
    """Return the ``lang`` and ``source`` columns, with nulls replaced by empty strings."""
    names = ("lang", "source")
    return [coalesce(col(name).cast("string"), lit("")).alias(name) for name in names]


def count_terms(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Return the ``count`` per ``lang``, ``source`` and ``term``, with the total ``lang_count``.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each language
    keeps the terms that occur in at least ``min_documents`` of its documents. Every row counts as a
    document regardless of its id. A null text, language or source is treated as empty.
    """
    rows = documents.select(
        *origin(),
        text_or_empty().alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    chunks = map_partitions(
        rows, partial(_count_chunks, min_documents=min_documents), _CHUNK_SCHEMA
    )
    partitioned = chunks.repartition("chunk").sortWithinPartitions(xxhash64("chunk"))
    aggregate_terms = partial(_aggregate_term_counts, min_documents=min_documents)
    partial_counts = checkpoint_to_parquet(
        map_partitions(partitioned, aggregate_terms, _TERM_SCHEMA)
    )
    return checkpoint_to_parquet(
        partial_counts.join(
            _filter_frequent_terms(partial_counts, min_documents), ["term", "lang"]
        )
        .select("lang", "term", "lang_count", inline("by_source"))
        .groupBy("lang", "source", "term", "lang_count")
        .agg(F.sum("count").alias("count"))
    )


def _filter_frequent_terms(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return the terms that meet the minimum document frequency, with their ``lang_count``.

    A document may appear in several partial counts of a term, so these give only lower and upper
    bounds on its document frequency. When the bounds are inconclusive, all of the term's partial
    counts are below the threshold and still list their documents, allowing an exact count.
    """
    candidates = checkpoint_to_parquet(
        partial_counts.groupBy("lang", "term")
        .agg(
            F.sum("occurrences").alias("lang_count"),
            (F.max("documents") >= min_documents).alias("is_certain"),
            F.sum("documents").alias("at_most"),
        )
        .where(col("at_most") >= min_documents)
    )
    term_cols = ("lang", "term", "lang_count")
    confirmed = (
        partial_counts.where(col("documents") < min_documents)
        .join(candidates.where("NOT is_certain"), ["term", "lang"])
        .select(*term_cols, explode("holders").alias("holder"))
        .groupBy(*term_cols)
        .agg(count_distinct("holder").alias("documents"))
        .where(col("documents") >= min_documents)
    )
    return checkpoint_to_parquet(
        candidates.where("is_certain")
        .select(*term_cols)
        .union(confirmed.select(*term_cols))
    )


def _count_chunks(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[Columns]:
    for batch in coalesce_batches(batches, _POOL_BYTES):
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        distinct_chunks, chunk_idx, doc_idx, counts = _count_chunks_per_document(
            batch["text"]
        )
        lang_idx, source_idx = (
            _dictionary_indices(batch[name])[doc_idx] for name in ("lang", "source")
        )
        lang_bounds = find_run_boundaries(chunk_idx, lang_idx)
        source_bounds = find_run_boundaries(chunk_idx, lang_idx, source_idx)
        doc_counts = np.diff(lang_bounds)
        is_rare = doc_counts < min_documents
        rare_doc_ids = batch["row"].take(doc_idx[np.repeat(is_rare, doc_counts)])
        by_source = pa.StructArray.from_arrays(
            [
                batch["source"].take(doc_idx[source_bounds[:-1]]),
                sum_segments(counts, source_bounds),
            ],
            ["source", "count"],
        )
        yield {
            "lang": batch["lang"].take(doc_idx[lang_bounds[:-1]]),
            "chunk": distinct_chunks.take(chunk_idx[lang_bounds[:-1]]),
            "holders": pa.ListArray.from_arrays(
                sizes_to_offsets(doc_counts * is_rare), rare_doc_ids
            ),
            "by_source": pa.ListArray.from_arrays(
                np.searchsorted(source_bounds, lang_bounds), by_source
            ),
        }


def _count_chunks_per_document(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct chunks, and (chunk index, document index, count) arrays sorted by both."""
    dictionaries, pair_counts, code_offset = [], [], 0
    for start, stop in split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), BATCH_BYTES
    ):
        chunks = EncodedSegments.words(texts[start:stop])
        pairs = np.sort(
            (code_offset + chunks.codes.astype(np.int64)) << 32 | (start + chunks.owner)
        )
        run_bounds = find_run_boundaries(pairs)
        pair_counts.append(
            (pairs[run_bounds[:-1]], np.diff(run_bounds).astype(np.int32))
        )
        dictionaries.append(chunks.distinct)
        code_offset += len(chunks.distinct)
    encoded_chunks = pa.concat_arrays(dictionaries).dictionary_encode()
    pairs, counts = map(np.concatenate, zip(*pair_counts, strict=True))
    chunk_idx = encoded_chunks.indices.to_numpy()[pairs >> 32]
    doc_idx = pairs.astype(np.int32)
    order = np.argsort(chunk_idx.astype(np.int64) << 32 | doc_idx)
    return encoded_chunks.dictionary, chunk_idx[order], doc_idx[order], counts[order]


def _aggregate_term_counts(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[Columns]:
    """Join chunk-sorted partial counts to their chunk's terms, then merge by term and language."""
    for batch, chunk_idx, terms in _tokenize_distinct_chunks(
        coalesce_batches(filter(len, batches), _TALLY_POOL_BYTES)
    ):
        encoded_terms = terms.flatten().dictionary_encode()
        terms_by_row = pa.LargeListArray.from_arrays(
            terms.offsets, encoded_terms.indices
        ).take(chunk_idx)
        row_idx = pc.list_parent_indices(terms_by_row).to_numpy()
        term_idx = terms_by_row.flatten().to_numpy()
        group_key = (
            term_idx.astype(np.int64) << 32
            | _dictionary_indices(batch["lang"])[row_idx]
        )
        order = np.argsort(group_key)
        partial_counts = batch.drop_columns("chunk")
        entry_counts = sum(
            batch[name].value_lengths().to_numpy() for name in ("holders", "by_source")
        )
        for start, stop in split_ranges_by_size(
            entry_counts[row_idx[order]], _MERGED_ENTRIES
        ):
            slice_idx = order[start:stop]
            bounds = find_run_boundaries(group_key[slice_idx])
            merged = _merge_partial_counts(
                partial_counts.take(row_idx[slice_idx]), bounds, min_documents
            )
            yield {
                "term": encoded_terms.dictionary.take(term_idx[slice_idx[bounds[:-1]]]),
                **merged,
            }


def _tokenize_distinct_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array]]:
    """Yield each batch with its rows' chunk dictionary indices and each distinct chunk's terms.

    A chunk that continues from the previous batch reuses its cached terms.
    """
    last_chunk = last_terms = None
    for batch in batches:
        chunks = batch["chunk"].dictionary_encode()
        cached_terms = [last_terms] if chunks.dictionary[0] == last_chunk else []
        terms = pa.concat_arrays(
            [*cached_terms, _tokenize(chunks.dictionary[len(cached_terms) :])]
        )
        last_chunk = chunks.dictionary[-1]
        last_terms = terms[-1:]
        yield batch, chunks.indices, terms


def _tokenize(chunks: pa.Array) -> pa.Array:
    """Split each chunk into terms. Relies on every byte of a non-ASCII character exceeding 0x7F."""
    data, bounds = to_flat_bytes(pc.ascii_lower(chunks))
    is_letter = (data > 0x7F) | (data >= ord("a")) & (data <= ord("z"))
    follows_letter = np.append(False, is_letter)
    follows_letter[bounds] = False
    is_term_start = is_letter & ~follows_letter[:-1]
    terms = to_binary_array(
        data[is_letter], np.flatnonzero(np.append(is_term_start[is_letter], True))
    )
    chunk_offsets = np.searchsorted(np.flatnonzero(is_term_start), bounds)
    return pa.LargeListArray.from_arrays(chunk_offsets, terms.view(pa.large_string()))


def _merge_partial_counts(
    partial_counts: pa.RecordBatch, bounds: np.ndarray, min_documents: int
) -> Columns:
    """Merge each group of rows delimited by ``bounds``, capping ``documents`` at the threshold."""
    group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

    def find_distinct_per_group(
        lists: pa.Array, values: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return the (group, value) sort order, its run bounds, and group offsets into the runs."""
        entry_groups = group_ids[pc.list_parent_indices(lists).to_numpy()]
        pairs = entry_groups << 32 | _dictionary_indices(values)
        order = np.argsort(pairs)
        run_bounds = find_run_boundaries(pairs[order])
        return (
            order,
            run_bounds,
            sizes_to_offsets(
                np.bincount(entry_groups[run_bounds[:-1]], minlength=len(bounds) - 1)
            ),
        )

    doc_ids = partial_counts["holders"].flatten()
    order, run_bounds, group_offsets = find_distinct_per_group(
        partial_counts["holders"], doc_ids
    )
    is_already_frequent = (
        sum_segments(partial_counts["holders"].value_lengths().to_numpy() == 0, bounds)
        > 0
    )
    doc_counts = np.diff(group_offsets)
    is_rare = ~is_already_frequent & (doc_counts < min_documents)
    rare_doc_ids = doc_ids.take(order[run_bounds[:-1]][np.repeat(is_rare, doc_counts)])

    sources, counts = map(
        partial_counts["by_source"].flatten().field, ("source", "count")
    )
    order, run_bounds, group_offsets = find_distinct_per_group(
        partial_counts["by_source"], sources
    )
    sources = sources.take(order[run_bounds[:-1]])
    counts = sum_segments(counts.to_numpy()[order], run_bounds)
    by_source = pa.StructArray.from_arrays([sources, counts], ["source", "count"])
    return {
        "lang": partial_counts["lang"].take(bounds[:-1]),
        "occurrences": sum_segments(counts, group_offsets),
        "documents": np.where(is_rare, doc_counts, min_documents),
        "holders": pa.ListArray.from_arrays(
            sizes_to_offsets(doc_counts * is_rare), rare_doc_ids
        ),
        "by_source": pa.ListArray.from_arrays(group_offsets, by_source),
    }


def _dictionary_indices(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
