"""Find all candidate pairs in a large group of texts by prefix filtering on their rarest features.

A feature (the ``piece`` column) is a word unigram or bigram. An edit destroys at most one feature
in a non-overlapping set. So if a text selects more such features than its maximum edit distance,
every similar text of equal or shorter length must contain at least the excess. Each text selects as
probes the features that occur in the fewest components. A text with enough unique features produces
no candidates, no matter how many texts share its boilerplate.

A text that differs only in how often it repeats common words uses occurrence-numbered words
instead, such as its third 'the'. An edit also removes at most one of those.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, explode, struct

from martkit.llm.arrays import to_flat_bytes
from martkit.llm.order_minhash import WORD_HASH_DTYPE, OrderMinHash, hash_occurrences
from martkit.llm.steps import checkpoint_to_parquet
from martkit.llm.words import hash_pairs
from martkit.llm.workers import Columns, map_batches
from martkit.operators.joins import lookup_join

# A text selects up to this many features beyond its edit limit, which makes chance matches rare.
_MIN_SHARED_FEATURES = 4
_FEATURE_SCHEMA = "node binary, component bigint, length bigint, pieces array<bigint>"


def find_overlapping_pairs(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Pair each ``node`` with every candidate ``other_node`` of equal or shorter length.

    ``texts`` has one row per ``node``, with its ``words`` and ``component`` id.
    Pairs within the same component are never generated, regardless of its size.
    """
    features = map_batches(texts, _extract_features, _FEATURE_SCHEMA, sized_by="words")
    features = features.withColumn("piece", explode("pieces")).drop("pieces")
    frequencies = features.groupBy("piece").agg(
        count_distinct("component").alias("spread")
    )
    shared_features = checkpoint_to_parquet(frequencies.where("spread > 1"))
    postings = checkpoint_to_parquet(
        lookup_join(features, shared_features, ["piece"], "inner")
    )
    shared_by_node = postings.groupBy("node").agg(
        collect_list(struct("piece", "spread")).alias("known")
    )
    schema = f"{_FEATURE_SCHEMA}, times array<bigint>, shortest bigint, needed bigint"
    select_probes = partial(_select_rarest_features, method=method)
    selected = checkpoint_to_parquet(
        map_batches(
            texts.join(shared_by_node, "node"), select_probes, schema, sized_by="words"
        )
    )

    probes = selected.selectExpr(
        "*", "inline(arrays_zip(pieces, times)) AS (piece, weight)"
    )
    inverted_index = postings.select("piece", "node", "component", "length")
    inverted_index = inverted_index.toDF(
        "piece", "other_node", "other_component", "other_length"
    )
    feature_components = inverted_index.select("piece", "other_component").distinct()
    return (
        lookup_join(
            probes.drop("pieces", "times"),
            feature_components,
            ["piece"],
            "inner",
            spread_by="node",
        )
        .where("component != other_component")
        .join(inverted_index, ["piece", "other_component"])
        .where("other_length >= shortest")
        .where("other_length < length OR (other_length = length AND other_node < node)")
        .groupBy("node", "other_node", "needed")
        .agg(F.sum("weight").alias("found"))
        .where("found >= needed")
        .select("node", "other_node")
    )


def _iter_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's length and its unigram, bigram and occurrence-numbered word hashes."""
    data, offsets = to_flat_bytes(texts)
    words = data.view(WORD_HASH_DTYPE).astype(np.uint64)
    offsets = offsets // WORD_HASH_DTYPE.itemsize
    unigrams = hash_pairs(words, 0)
    bigrams = hash_pairs(words[:-1], words[1:])
    occurrences = hash_occurrences(words, offsets)
    for start, stop in pairwise(offsets.tolist()):
        feature_groups = (
            unigrams[start:stop],
            bigrams[start : max(start, stop - 1)],
            occurrences[start:stop],
        )
        yield stop - start, np.concatenate(feature_groups).view(np.int64)


def _extract_features(batch: pa.RecordBatch) -> Columns:
    lengths, features_per_text = zip(*_iter_features(batch["words"]), strict=True)
    return {
        **{name: batch[name] for name in ("node", "component")},
        "length": lengths,
        "pieces": [np.unique(features) for features in features_per_text],
    }


def _select_rarest_features(batch: pa.RecordBatch, method: OrderMinHash) -> Columns:
    """Return each text's selected shared features (``pieces``) and their counts (``times``).

    A similar text has a length of at least ``shortest`` and matches at least ``needed`` probes.
    """
    lengths, probes, min_overlaps = [], [], []
    for (length, features), shared_entries in zip(
        _iter_features(batch["words"]), batch["known"], strict=True
    ):
        shared, shared_frequencies = (
            field.to_numpy() for field in shared_entries.values.flatten()
        )
        sort_order = shared.argsort()
        indices = sort_order[
            np.minimum(
                shared.searchsorted(features, sorter=sort_order), len(shared) - 1
            )
        ]
        frequencies = np.where(
            shared[indices] == features, shared_frequencies[indices], 1
        )
        probe_positions, min_overlap = _select_cheapest_probes(
            frequencies, length, method.max_edits(length)
        )
        lengths.append(length)
        probes.append(np.unique_counts(features[probe_positions]))
        min_overlaps.append(min_overlap)
    return {
        **{name: batch[name] for name in ("node", "component")},
        "length": lengths,
        "pieces": [probe.values for probe in probes],
        "times": [probe.counts for probe in probes],
        "shortest": lengths - method.max_edits(np.array(lengths)),
        "needed": min_overlaps,
    }


def _select_cheapest_probes(
    frequencies: np.ndarray, length: int, max_edits: int
) -> tuple[np.ndarray, int]:
    """Return the probe positions (empty if too few features are shared) and the minimum overlap."""
    ngram_freqs = frequencies[:-length]
    occurrence_freqs = frequencies[-length:]
    rarest_occurrences = (
        len(ngram_freqs)
        + occurrence_freqs.argsort(kind="stable")[: max_edits + _MIN_SHARED_FEATURES]
    )
    options = []
    for positions in (
        select_rarest_positions(ngram_freqs, max_edits),
        rarest_occurrences,
    ):
        probes = positions[frequencies[positions] > 1]
        min_overlap = len(positions) - max_edits
        options.append(
            (probes if len(probes) >= min_overlap else probes[:0], min_overlap)
        )
    return min(options, key=lambda option: frequencies[option[0]].sum())


def select_rarest_positions(frequencies: np.ndarray, max_edits: int) -> np.ndarray:
    """Select more than ``max_edits`` non-overlapping features, minimizing the highest frequency.

    ``frequencies`` holds the frequency of each unigram in a text, followed by that of each bigram.
    """
    cutoffs = np.unique(frequencies)
    cutoff_index = bisect_right(
        cutoffs,
        max_edits,
        key=lambda cutoff: len(_select_non_overlapping(frequencies <= cutoff)),
    )
    positions = _select_non_overlapping(
        frequencies <= cutoffs[min(cutoff_index, len(cutoffs) - 1)]
    )
    return positions[
        frequencies[positions].argsort(kind="stable")[
            : max_edits + _MIN_SHARED_FEATURES
        ]
    ]


def _select_non_overlapping(is_rare: np.ndarray) -> np.ndarray:
    """Select all rare unigrams, plus every other bigram in each run of rare bigrams between them."""
    rare_unigrams, rare_bigrams = np.split(is_rare, [(len(is_rare) + 1) // 2])
    is_eligible = rare_bigrams & ~rare_unigrams[:-1] & ~rare_unigrams[1:]
    positions = np.arange(len(rare_bigrams))
    rank_in_run = positions - np.maximum.accumulate(
        np.where(is_eligible, -1, positions)
    )
    return np.flatnonzero(np.concatenate([rare_unigrams, rank_in_run % 2 == 1]))
