"""Measure vocabulary divergence between same-language sources and find the terms that drive it.

A distribution assigns each retained term of the language a smoothed frequency in parts per billion.
Frequencies p and q contribute (p - q)² / (p + q), rounded down. The sum over all terms is the
triangular discrimination (Topsøe, 2000). Only integer arithmetic is used, so results do not
depend on aggregation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from martkit.llm.steps import checkpoint_to_parquet
from martkit.llm.term_counts import MIN_DOCUMENTS, count_terms, origin
from martkit.llm.workers import configure_workers
from martkit.operators.joins import union_with_label, lookup_join, union_all
from martkit.operators.ranking import top_n_per_group

SCALE = 1_000_000_000
PSEUDO_COUNT = 2
# Approximate sources per tile and terms per shard. Each task compares two tiles on one shard.
TILE_SOURCES = 64
SHARD_TERMS = 4096

_GROUP_KEYS = ("lang", "source")


def audit_sources(
    documents: DataFrame, *, min_documents: int = MIN_DOCUMENTS, top_terms: int = 10
) -> DataFrame:
    """Return ranked rows of ``part``, ``item`` and ``value`` for each ``lang`` and ``source``.

    'pair' rows hold the divergence from every other source in the language. 'term' rows hold the
    ``top_terms`` terms that the source overuses most relative to the whole language. ``rank``
    starts at 1 and follows descending value, with ties broken by the item's byte order.

    ``documents`` must have ``text``, ``lang`` and ``source``; nulls are treated as ''. Duplicate
    rows are counted. A source without terms has a uniform distribution, and in a language without
    retained terms all pairs have the value 0.
    """
    counts = count_terms(documents, min_documents)
    groups = checkpoint_to_parquet(_compute_group_totals(documents, counts))
    frequencies = lookup_join(counts, groups, _GROUP_KEYS).withColumn(
        "p", _scaled_frequency("count", "total")
    )
    order_by = [desc("value"), "item"]
    overused_terms = (
        frequencies.withColumn("q", _scaled_frequency("lang_count", "lang_total"))
        .where("p > q")
        .selectExpr(
            *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
        )
    )
    rank = row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order_by))
    parts = {
        "pair": _compute_pairwise_divergences(frequencies, groups).withColumn(
            "place", rank
        ),
        "term": top_n_per_group(overused_terms, _GROUP_KEYS, order_by, top_terms),
    }
    return union_with_label("part", parts).selectExpr(
        *_GROUP_KEYS, "part", "item", "value", "place AS rank"
    )


def _scaled_frequency(count: str, total: str) -> Column:
    """Return the smoothed, scaled frequency, using slow decimals only if bigint would overflow."""
    numerator = f"({count} + {PSEUDO_COUNT})"
    denominator = f"greatest(1, {total} + {PSEUDO_COUNT} * terms)"
    bigint_sql, decimal_sql = (
        f"{SCALE}L * {numerator}::{sql_type} div {denominator}"
        for sql_type in ("bigint", "decimal(20)")
    )
    return expr(f"1 + if({numerator} < {2**63 // SCALE}, {bigint_sql}, {decimal_sql})")


def _compute_group_totals(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source's ``total``, with its language's ``lang_total`` and distinct ``terms``."""
    zero_counts = documents.select(*origin(), lit(0).alias("count"))
    source_totals = (
        union_all([zero_counts, counts])
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("total"))
    )
    lang_totals = counts.groupBy("lang").agg(
        count_distinct("term").alias("terms"), F.sum("count").alias("lang_total")
    )
    return lookup_join(source_totals, lang_totals, ["lang"]).fillna(0)


def _compute_pairwise_divergences(
    frequencies: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute the divergence of each pair of sources, summing over blocks of bounded size.

    Each block receives the observed frequencies plus one null-term row per source. That row holds
    the source's default frequency for missing terms, so zero counts are never materialised.
    """
    n_tiles = ceil(col("sources") / TILE_SOURCES)
    n_shards = greatest(lit(1), ceil(col("terms") / SHARD_TERMS))
    observed = frequencies.withColumn("shard", pmod(xxhash64("term"), n_shards))
    defaults = groups.withColumn("p", _scaled_frequency("0", "total"))
    defaults = defaults.withColumn("shard", explode(sequence(lit(0), n_shards - 1)))
    sources_per_lang = checkpoint_to_parquet(
        groups.groupBy("lang").agg(F.count("*").alias("sources"))
    )
    configure_workers(frequencies.sparkSession)
    partial_sums = (
        lookup_join(
            union_all([observed, defaults]),
            sources_per_lang.where("sources > 1"),
            ["lang"],
            "inner",
        )
        .withColumn("tile", pmod(xxhash64("source"), n_tiles))
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .selectExpr(
            *(*_GROUP_KEYS, "term", "p", "terms", "shard", "tile"),
            *("least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"),
        )
        .groupBy("shard", "lang", "low_tile", "high_tile")
        .applyInArrow(
            _compute_block_divergences,
            "lang string, source string, item string, value bigint",
        )
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _compute_block_divergences(block: pa.Table) -> pa.Table:
    sources = block.filter(pc.is_null(block["term"]))
    observed = block.filter(pc.is_valid(block["term"]))
    terms = observed["term"].combine_chunks().dictionary_encode()
    defaults = sources["p"].to_numpy()
    tiles = sources["tile"].to_numpy()
    frequencies = np.repeat(defaults[:, None], len(terms.dictionary), axis=1)
    source_indices = pc.index_in(observed["source"], sources["source"]).to_numpy()
    frequencies[source_indices, terms.indices.to_numpy()] = observed["p"].to_numpy()

    # Shard 0 counts every term as missing from both sources; each shard corrects for its own terms.
    metadata = (
        block.select(["terms", "shard", "low_tile", "high_tile"])
        .slice(0, 1)
        .to_pylist()[0]
    )
    default_weight = metadata["terms"] * (metadata["shard"] == 0) - frequencies.shape[1]
    divergences = default_weight * _divergence_term(defaults[:, None], defaults)
    is_pair = np.triu(
        tiles[:, None] + tiles == metadata["low_tile"] + metadata["high_tile"], 1
    )
    for i, pair_mask in enumerate(is_pair):
        divergences[i, pair_mask] += _divergence_term(
            frequencies[i], frequencies[pair_mask]
        ).sum(axis=1)
    left, right = np.nonzero(is_pair)
    pairs = sources.take(np.concatenate([left, right])).select(_GROUP_KEYS)
    pairs = pairs.append_column(
        "item", sources["source"].take(np.concatenate([right, left]))
    )
    return pairs.append_column("value", pa.array(np.tile(divergences[left, right], 2)))


def _divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
