"""Count alignment links between the token ids of two tokenizers, and score texts by those counts.

The counts identify the best match in tokenizer A for each token of tokenizer B, which is used to
transfer embeddings and output layers to a new vocabulary. The links themselves transfer per-token
annotations, such as labels or loss masks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from martkit.llm.arrays import to_flat_bytes, coalesce_batches, sum_segments
from martkit.llm.steps import checkpoint_to_parquet
from martkit.llm.token_alignment import ENDS_A, ENDS_B
from martkit.llm.tokenizing import TOKEN_ID_DTYPE
from martkit.llm.workers import (
    Columns,
    sizes_to_offsets,
    map_partitions,
    split_batches_by_size,
)

# The most frequent pairs are broadcast, at 17 bytes each. The rest use a shuffle join.
MAX_BROADCAST_PAIRS = 1_000_000

_LINK_COLUMNS = ("a_ids", "b_ids", "links")
_SCORE_COLUMNS = ("n_best", "count_sum")
_POOL_BYTES = 8 * 1024**2
_LINKS_PER_BATCH = 64 * 1024
_LINK_SCHEMA = (
    "doc_id bigint, group_index int, a_index int, b_index int, a_id bigint, b_id bigint"
)


def explode_links(alignment: DataFrame) -> DataFrame:
    """Return one row per link with its ``doc_id``, ``a_id``, ``b_id`` and position.

    ``group_index``, ``a_index`` and ``b_index`` are zero-based indices into the text's groups, A
    tokens and B tokens. A text without tokens produces no rows, and duplicate rows produce duplicate
    links. Does not shuffle.
    """
    return map_partitions(
        alignment.select("doc_id", *_LINK_COLUMNS), _explode_link_batches, _LINK_SCHEMA
    )


def count_links(alignment: DataFrame) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` pair with its link ``count`` across all texts.

    ``is_best`` is true if no pair with the same ``b_id`` has a higher count.
    """
    partial_counts = map_partitions(
        alignment.select(*_LINK_COLUMNS), _count, "pair bigint, count bigint"
    )
    # Each window partition has at most one row per token id of A.
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return (
        partial_counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .selectExpr("pair >> 32 AS a_id", "pair & 4294967295 AS b_id", "count")
        .withColumn("is_best", is_best)
    )


def score_links(
    alignment: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's ids and links by ``n_best`` and ``count_sum``; keep its other columns.

    ``n_best`` counts its links that are the best, or tied for the best, of their id of B.
    ``count_sum`` adds up the corpus-wide counts of its links. Both are 0 without links, and every
    row counts, repeated ones too.

    Tasks look up the commonest pairs, at most ``max_broadcast_pairs``, in place. Only links of
    rarer pairs are shuffled, so that join has no hot key.
    """
    passthrough = struct(alignment.drop(*_LINK_COLUMNS, *_SCORE_COLUMNS)["*"]).alias(
        "others"
    )
    checkpointed = checkpoint_to_parquet(alignment.select(passthrough, *_LINK_COLUMNS))
    pair_key = shiftleft("a_id", 32).bitwiseOR(col("b_id")).alias("pair")
    counts = checkpoint_to_parquet(
        count_links(checkpointed).select(pair_key, "count", "is_best")
    )
    schema = f"""{checkpointed.select("others").schema.toDDL()},
        n_best bigint, count_sum bigint, rare_pairs array<bigint>"""
    look_up_counts = partial(
        _look_up_pair_counts,
        common=_broadcast_frequent_pairs(counts, max_broadcast_pairs),
    )
    scored = map_partitions(checkpointed, look_up_counts, schema)
    scored = checkpoint_to_parquet(
        scored.withColumn("row", monotonically_increasing_id())
    )
    rare_scores = (
        scored.select("row", explode("rare_pairs").alias("pair"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(
            count_if("is_best").alias("rare_n_best"),
            F.sum("count").alias("rare_count_sum"),
        )
    )
    total_exprs = (
        f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in _SCORE_COLUMNS
    )
    return scored.join(rare_scores, "row", "left").selectExpr("others.*", *total_exprs)


def _broadcast_frequent_pairs(counts: DataFrame, max_pairs: int) -> Broadcast:
    """Broadcast frequent pairs, using the lowest power-of-two count cutoff that fits ``max_pairs``."""
    count_bit_length = length(F.bin("count"))
    histogram = counts.groupBy(count_bit_length).count().collect()
    excluded_bit_lengths = (
        bits
        for bits, _ in histogram
        if sum(n_pairs for bin_bits, n_pairs in histogram if bin_bits >= bits)
        > max_pairs
    )
    frequent_pairs = counts.where(
        count_bit_length > max(excluded_bit_lengths, default=0)
    ).toArrow()
    columns = {
        name: frequent_pairs[name].to_numpy() for name in frequent_pairs.column_names
    }
    return counts.sparkSession.sparkContext.broadcast(columns)


def _encode_id_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's two token ids packed into one int64, and the per-text link offsets."""
    links, offsets = to_flat_bytes(batch["links"])

    def gather_token_ids(column: str, end_flag: int) -> np.ndarray:
        token_indices = np.zeros(len(links), np.int64)
        np.cumsum(links[:-1] & end_flag > 0, out=token_indices[1:])
        return to_flat_bytes(batch[column])[0].view(TOKEN_ID_DTYPE).take(token_indices)

    return (
        gather_token_ids("a_ids", ENDS_A).astype(np.int64) << 32
        | gather_token_ids("b_ids", ENDS_B),
        offsets,
    )


def _explode_link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, "links", _LINKS_PER_BATCH):
        (links, offsets), (pairs, _) = to_flat_bytes(batch["links"]), _encode_id_pairs(
            batch
        )
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        end_masks = {
            "group_index": ENDS_A | ENDS_B,
            "a_index": ENDS_A,
            "b_index": ENDS_B,
        }
        prefix_sums = {
            name: sizes_to_offsets(links & mask == mask)
            for name, mask in end_masks.items()
        }
        yield {
            "doc_id": batch["doc_id"].take(row_indices),
            **{
                name: sums[:-1] - sums[offsets[row_indices]]
                for name, sums in prefix_sums.items()
            },
            "a_id": pairs >> 32,
            "b_id": pairs & 0xFFFFFFFF,
        }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    batch_counts = (pc.value_counts(_encode_id_pairs(batch)[0]) for batch in batches)
    for coalesced in coalesce_batches(
        map(pa.RecordBatch.from_struct_array, batch_counts), _POOL_BYTES
    ):
        totals = coalesced.to_pandas().groupby("values", sort=False)["counts"].sum()
        yield {"pair": totals.index.to_numpy(), "count": totals.to_numpy()}


def _look_up_pair_counts(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[Columns]:
    pair_index = pd.Index(common.value["pair"])
    # Pairs missing from the broadcast get index -1, which selects the appended zero sentinel.
    counts, is_best = (
        np.append(common.value[name], 0) for name in ("count", "is_best")
    )
    for batch in batches:
        pairs, offsets = _encode_id_pairs(batch)
        indices = pair_index.get_indexer(pairs)
        rare_positions = np.flatnonzero(indices < 0)
        yield {
            "others": batch["others"],
            "n_best": sum_segments(is_best[indices], offsets),
            "count_sum": sum_segments(counts[indices], offsets),
            "rare_pairs": pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, offsets), pairs[rare_positions]
            ),
        }
