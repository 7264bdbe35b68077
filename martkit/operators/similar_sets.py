"""Approximate top-n search for the entities with the most similar item sets.

A self-join on items would pair all entities that share any item. Instead, identical sets are
deduplicated, and each distinct set is bucketed by the hashes of some of its subsets. Among the sets
that contain a given subset, the smallest are the most similar to any other. Each bucket therefore
keeps only its few smallest sets, and each set is compared with those in its own buckets. The cost
is linear in the number of distinct sets.

The subsets are prefixes of a set's items under several random permutations, as in an LSH forest
(Bawa, Condie and Ganesan, 2005). For a small set these are nearly all of its subsets, and for a
large one they are its MinHash samples.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from martkit.functions.columns import all_not_null
from martkit.operators.joins import lookup_join
from martkit.operators.ranking import top_n_per_group
from martkit.plans.lineage import materialise
from martkit.plans.shipping import ship_library
from martkit.session import get_shuffle_partitions

NUM_PERMUTATIONS = 48
# Range of prefix lengths hashed for large sets. Small sets use those that can reach the threshold.
_FEWEST_SIGNED, _MOST_SIGNED = 3, 8


def find_most_similar(
    df: DataFrame,
    entity: str,
    item: str,
    n: int,
    threshold: float,
    orders: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Find up to ``n`` neighbours per ``entity`` with Jaccard similarity of at least ``threshold``.

    Returns the entity, the 1-based rank ``place``, the neighbour ``other``, the number of items
    ``shared`` and the ``similarity``. Both metrics are exact, but a closer neighbour may be missed;
    more permutations (``orders``) improve recall. Identical sets are never missed. Duplicate
    entity-item pairs and pairs with a null are ignored.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1")
    by_entity = df.where(all_not_null(entity, item)).groupBy(entity)
    item_sets = materialise(by_entity.agg(sort_array(collect_set(item)).alias("items")))
    # Keep n + 1 throughout, since an entity's matches include the entity itself.
    by_item_set = top_n_per_group(item_sets, ["items"], [entity], n + 1).groupBy(
        "items"
    )
    unique_sets = by_item_set.agg(collect_list(entity).alias("members"))
    unique_sets = materialise(
        unique_sets.repartition(get_shuffle_partitions(df.sparkSession))
    )
    matches = _select_top_matches(
        _candidates(unique_sets, n + 1, threshold, orders), n + 1, threshold
    )
    matches = unique_sets.select("items", _set_id()).join(matches, "name").drop("name")
    neighbours = F.slice(
        F.filter("partners", lambda match: match["other"] != col(entity)), 1, n
    )
    return (
        lookup_join(item_sets, matches, ["items"], "inner", spread_by=entity)
        .select(entity, posexplode(neighbours))
        .selectExpr(entity, "pos + 1", "col.other", "col.shared", "-col.rank")
        .toDF(entity, "place", "other", "shared", "similarity")
    )


def _set_id() -> Column:
    """Identify a distinct set by its smallest member, which sorts far faster than an item array."""
    return array_min("members").alias("name")


def _select_top_matches(
    candidates: DataFrame, top_k: int, threshold: float
) -> DataFrame:
    """Return the best ``partners`` per set id (``name``); ``rank`` is the negated similarity."""
    # Spark would inline a plain expression at each use, but evaluates a generator only once.
    shared_count = explode_outer(array(F.size(array_intersect("items", "other_items"))))
    similarity = expr("shared / (size(items) + size(other_items) - shared)")
    sorted_matches = sort_array(collect_set(struct("rank", "other", "shared")))
    return (
        candidates.withColumn("shared", shared_count)
        .where(similarity >= threshold)
        .select(
            "name",
            "shared",
            (-similarity).alias("rank"),
            explode("members").alias("other"),
        )
        .repartition("name")
        .groupBy("name")
        .agg(F.slice(sorted_matches, 1, top_k).alias("partners"))
    )


def _candidates(
    unique_sets: DataFrame, top_k: int, threshold: float, orders: int
) -> DataFrame:
    """Pair each set with itself and with candidate sets, as ``other_items`` and their ``members``."""
    size = F.size("items")
    other_size = F.size("other_items")
    signatures = materialise(_with_prefix_signatures(unique_sets, threshold, orders))
    signatures = signatures.selectExpr("items", "members", "explode(subsets) AS subset")
    # Keep the top sets per size band, or small sets would displace the only matches of large ones.
    banded = signatures.withColumn(
        "scale", ceil(log2(greatest(size, lit(_MOST_SIGNED))))
    )
    order_by = [size, xxhash64("subset", "items")]
    smallest = top_n_per_group(banded, ["subset", "scale"], order_by, top_k)
    # Force a sort-merge join: Spark estimates the size before the explode and might broadcast.
    smallest = smallest.selectExpr("subset", "items AS other_items", "members").hint(
        "merge"
    )
    query_sets = signatures.select(_set_id(), "items", "subset")
    pairs = (
        lookup_join(query_sets, smallest, ["subset"], "inner", spread_by="name")
        .where(least(size, other_size) / greatest(size, other_size) >= threshold)
        .where(col("name") != array_min("members"))
        .drop("subset")
    )
    return pairs.unionByName(
        unique_sets.select("*", _set_id(), col("items").alias("other_items"))
    )


def _with_prefix_signatures(
    unique_sets: DataFrame, threshold: float, orders: int
) -> DataFrame:
    """Add ``subsets``, the hashes of the distinct prefixes of ``items`` over all permutations."""

    def hash_item(item: Column) -> Column:
        return array(*(xxhash64(lit(seed + 1), item) for seed in range(orders)))

    ship_library(unique_sets.sparkSession)
    hashed = unique_sets.select(
        "items", "members", flatten(transform("items", hash_item)).alias("lots")
    )
    schema = unique_sets.selectExpr(
        "items", "members", "array(items) AS subsets"
    ).schema.toNullable()
    prefixes = hashed.mapInArrow(
        partial(_generate_prefixes, threshold=threshold, orders=orders), schema
    )
    return prefixes.withColumn(
        "subsets", transform("subsets", lambda subset: xxhash64(subset))
    )


def _generate_prefixes(
    batches: Iterator[pa.RecordBatch], threshold: float, orders: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["items"].value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            sets = batch.filter(sizes == size)
            hashes = sets["lots"].flatten().to_numpy().reshape(len(sets), size, orders)
            min_length = min(math.ceil(size * threshold), _FEWEST_SIGNED)
            subsets = _get_distinct_prefixes(
                sets["items"].flatten(), hashes, min_length
            )
            yield pa.record_batch(
                [*sets.columns[:2], subsets], ["items", "members", "subsets"]
            )


def _get_distinct_prefixes(
    items: pa.Array, hashes: np.ndarray, min_length: int
) -> pa.Array:
    """List distinct prefixes of equal-sized sets; ``hashes`` has axes (set, item, permutation)."""

    def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)

    num_sets, size, _ = hashes.shape
    item_idx = hashes.argsort(axis=1, kind="stable")[:, :_MOST_SIGNED]
    # Summing a random number per item gives each subset an order-independent fingerprint.
    sums = (
        np.random.default_rng(0)
        .integers(2**64, size=size, dtype=np.uint64)[item_idx]
        .cumsum(1)
    )
    sort_idx = sums.argsort(axis=2)
    is_distinct = np.ones(sums.shape, bool)
    is_distinct[..., 1:] = np.diff(np.take_along_axis(sums, sort_idx, axis=2)) != 0
    is_distinct[:, : min_length - 1] = False
    set_idx, end_idx, _ = np.nonzero(is_distinct)
    in_prefix = np.arange(item_idx.shape[1]) <= end_idx[:, None]
    prefix_idx = np.sort(
        np.where(in_prefix, item_idx[set_idx, :, sort_idx[is_distinct]], size)
    )
    prefix_items = items.take((prefix_idx + size * set_idx[:, None])[in_prefix])
    return to_list_array(
        to_list_array(prefix_items, end_idx + 1),
        np.bincount(set_idx, minlength=num_sets),
    )
