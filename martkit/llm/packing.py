"""Pack tokenised documents into as few training sequences as possible, using minimum bin slack.

Pieces of equal length are interchangeable, so bin packing is solved once for the whole corpus on
the length histogram, which has at most ``capacity`` entries. The result is a short list of
patterns, each used by many sequences. Spark then ranks the pieces of each length and joins them to
the slots that the patterns reserve for that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from martkit.llm.corpus import select_id_and_text
from martkit.llm.tokenizing import Vocabulary
from martkit.llm.workers import Columns, sizes_to_offsets, to_binary_array, map_batches
from martkit.plans.lineage import materialise
from martkit.session import get_shuffle_partitions
from martkit.sources.schemas import create_literal_df

MAX_SEQUENCE_LENGTH = 1024

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = """length bigint, first_rank bigint, stop_rank bigint, per_sequence bigint,
    first_sequence bigint, first_offset bigint"""


def split_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter than ``capacity``. Returns ``doc_id``, a zero-based
    ``piece`` index, ``start`` within the document, ``length`` and the ``ids`` as little-endian
    32-bit integers. A null or empty text yields one piece containing the end token. Duplicate rows
    each produce their own pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    split_fn = partial(_split_batch, vocabulary=vocabulary, capacity=capacity)
    return map_batches(select_id_and_text(documents), split_fn, _PIECE_SCHEMA)


def _split_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, capacity: int
) -> Columns:
    token_ids, offsets = vocabulary.encode(batch["text"])
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    stop = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": start,
        "length": stop - start,
        "ids": to_binary_array(token_ids, sizes_to_offsets(stop - start)),
    }


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Each piece's ``length`` must be between 1 and ``capacity``. Any existing placement is
    overwritten. Other columns are preserved and break ties between pieces of equal length, so
    placement is deterministic across retries.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Full-length pieces alone can be half of all rows, so salt each length into slices to avoid skew.
    piece = struct("*")
    salt = pmod(xxhash64(piece), lit(4 * get_shuffle_partitions(spark)))
    salted_pieces = materialise(
        pieces.select("length", salt.alias("slice"), piece.alias("piece"))
    )
    slice_counts = materialise(salted_pieces.groupBy("length", "slice").count())
    histogram = dict(
        slice_counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if not set(histogram) <= set(range(1, capacity + 1)):
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    placements = create_literal_df(
        spark, _iter_placements(histogram, capacity), _PLACEMENT_SCHEMA
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    )
    slice_offsets = slice_counts.select(
        "length", "slice", (cumulative_count - col("count")).alias("earlier")
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("piece")
    )
    return (
        salted_pieces.join(slice_offsets, ["length", "slice"])
        .withColumn("rank", col("earlier") + rank_in_slice - 1)
        .join(broadcast(placements), "length")
        .where("rank >= first_rank AND rank < stop_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``ids``, ``length`` and ``parts``.

    ``parts`` lists the ``offset``, ``doc_id`` and ``piece`` of each piece, for attention masks.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            "length",
            transform("parts", lambda part: part.dropFields("ids")).alias("parts"),
        )
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences using it.

    Each pattern takes the longest remaining piece plus the combination that best fills the rest of
    the sequence, and repeats while enough pieces remain. Afterwards, one of its lengths has fewer
    than half of its pieces left, and fewer than ``capacity``. This bounds the number of patterns at
    about ``capacity * log2(capacity)``, regardless of corpus size.
    """
    available = +Counter(histogram)
    while available:
        longest = Counter([max(available)])
        pattern = longest + solve_subset_sum(
            available - longest, capacity - max(available)
        )
        repeats = min(available[length] // count for length, count in pattern.items())
        available -= Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter:
    """Select the ``available`` lengths with the largest sum not exceeding ``max_sum``.

    Bit ``s`` of the ``reachable`` bitset is set if some subset sums to ``s``. Long pieces are tried
    first, which saves the short ones for filling later gaps.
    """
    reachable, mask = 1, (2 << max_sum) - 1
    steps = []
    for length in sorted(
        (length for length in available if length <= max_sum), reverse=True
    ):
        for _ in range(min(available[length], max_sum // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _iter_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of piece ranks to sequence slots."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
