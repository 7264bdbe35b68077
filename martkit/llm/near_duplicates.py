"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Any two similar texts that share an LSH bucket end up in the same class, a connected component of
the similarity graph. A skewed bucket may hold a third of the corpus, so most edges are found
without enumerating its pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket's most central node becomes its leader, and each node is aligned with its most
   frequent leader. This groups an original and its copies into a star, at one alignment per copy.
3. Each bucket is sorted by additional ordered samples, which splits it regardless of size and makes
   the most similar texts adjacent. Neighbours in different stars are aligned: first one pair per
   pair of stars, then the remaining pairs for stars that are still unlinked.
4. Buckets that still span several classes are resolved exactly. Those of bounded size are filtered
   by parity signature, while texts in larger ones are paired on their rarest features.

Steps 2 and 3 are heuristics that skip unlikely pairs. Step 4 prunes only pairs that cannot be
similar, so it is quadratic on large groups of dissimilar texts with nearly the same words.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    struct,
    xxhash64,
)

from martkit.llm.components import connected_components
from martkit.llm.corpus import (
    filter_by_keys,
    select_id_and_text,
    text_digest,
    unique_column_name,
)
from martkit.llm.order_minhash import (
    BAG_BITS,
    EPSILON,
    WORD_HASH_DTYPE,
    OrderMinHash,
    hash_words,
)
from martkit.llm.steps import checkpoint_to_parquet
from martkit.llm.word_overlap import find_overlapping_pairs
from martkit.llm.word_parity import find_candidate_pairs
from martkit.llm.workers import (
    Columns,
    to_binary_array,
    repartition_round_robin,
    map_batches,
)
from martkit.operators.dedup import keep_first
from martkit.operators.joins import broadcast_if_small, lookup_join
from martkit.operators.ordered import OrderedGroups, lag
from martkit.plans.lineage import materialise, materialise_and_measure

DEFAULT_METHOD = OrderMinHash()

_SKETCH_SCHEMA = """doc_id bigint, node binary, length bigint, buckets array<bigint>, paths array<int>,
    bag array<bigint>, parity binary"""
_WORD_COLUMNS = ("words", "other_words")
_STAR_PAIR_COLUMNS = ["left", "right"]
_NODE_PAIR_COLUMNS = ["node", "other_node"]
# Up to this bucket size, comparing parity signatures is cheaper than counting word frequencies.
_SCREENED_BUCKET = 4096

_SimilarityPredicate = Callable[[np.ndarray, np.ndarray], bool]


def cluster_near_duplicates(
    documents: DataFrame, method: OrderMinHash = DEFAULT_METHOD
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size``, ``is_original`` and ``digest``.

    ``class_id`` is the smallest id in the class, and that row is the original; null ids sort last,
    and the text digest breaks ties. Null, empty and blank texts form one class. Texts shorter than
    a shingle match only if their words are equal. Duplicate rows are all counted and returned.
    """
    texts = select_id_and_text(documents).withColumn("node", text_digest())
    sketches = materialise(
        map_batches(texts, partial(_sketch_batch, method=method), _SKETCH_SCHEMA)
    )
    members = _get_bucket_members(sketches)
    signatures = checkpoint_to_parquet(
        sketches.select("node", "length", "bag").distinct()
    )
    star_edges = _prefilter_candidates(
        _assign_star_centres(members), signatures, method
    )
    star_edges = _aligned(
        star_edges, _tokenize_nodes(texts, _nodes_of(star_edges)), method
    )
    stars = broadcast_if_small(_resolve_stars(star_edges))
    cross_star_pairs = _prefilter_candidates(
        _pair_sorted_neighbours(members, stars), signatures, method
    )
    links = _link_stars(
        cross_star_pairs, _tokenize_nodes(texts, _nodes_of(cross_star_pairs)), method
    )
    components = connected_components(links)

    rows = sketches.join(stars, "node", "left")
    rows = rows.selectExpr("doc_id", "node", "coalesce(star, node) AS component")
    rows = checkpoint_to_parquet(_remap_components(rows, components))
    missing_links = _find_missing_links(
        members, rows.drop("doc_id").distinct(), sketches, texts, method
    )
    return _assign_class_ids(
        _remap_components(rows, connected_components(missing_links))
    )


def keep_originals(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate ``documents`` to exactly one row per class, even if that row is repeated."""
    join_keys = {"doc_id": col("doc_id"), "digest": text_digest()}
    key_counts = (
        classes.where("class_size > 1").groupBy(*join_keys, "is_original").count()
    )
    duplicate_keys = materialise(key_counts.where("NOT is_original OR count > 1"))
    unique_df = filter_by_keys(
        documents, broadcast_if_small(duplicate_keys), join_keys, "left_anti"
    )
    if duplicate_keys.where("is_original").isEmpty():
        return unique_df
    repeated_df = filter_by_keys(
        documents, duplicate_keys.where("is_original"), join_keys, "left_semi"
    )
    digest_col = unique_column_name(documents, "digest")
    deduplicated_df = (
        repeated_df.withColumn(digest_col, text_digest())
        .dropDuplicates([digest_col])
        .drop(digest_col)
    )
    return unique_df.union(deduplicated_df)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``node``, ``path`` and bucket ``count`` for buckets with multiple distinct texts."""
    members = sketches.selectExpr(
        "node", "inline(arrays_zip(buckets, paths)) AS (bucket, path)"
    )
    has_multiple_nodes = F.min(xxhash64("node")) != F.max(xxhash64("node"))
    shared_buckets = members.groupBy("bucket").agg(
        count("*").alias("count"), has_multiple_nodes.alias("mixed")
    )
    shared_buckets = checkpoint_to_parquet(shared_buckets.where("mixed").drop("mixed"))
    return checkpoint_to_parquet(
        lookup_join(members, shared_buckets, ["bucket"], "inner").distinct()
    )


def _assign_star_centres(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent bucket leader, as ``other_node``.

    A bucket's leader is the node with the highest weight, defined as the total size of its buckets.
    An original shares more buckets with its copies than they do with each other.
    """
    nodes = members.groupBy("node").agg(F.sum("count"), collect_list("bucket"))
    nodes = nodes.toDF("node", "weight", "buckets")
    members = nodes.select("node", "weight", explode_outer("buckets").alias("bucket"))
    bucket_leaders = members.groupBy("bucket").agg(
        F.max(struct("weight", "node")).alias("best")
    )
    most_frequent_leader_sql = """array_max(transform(array_distinct(leaders), one ->
        struct(-size(array_remove(leaders, one)), one AS leader))).leader"""
    return (
        lookup_join(members, bucket_leaders, ["bucket"])
        .where("best.node != node")
        .groupBy("node")
        .agg(collect_list("best").alias("leaders"))
        .withColumn("chosen", expr(most_frequent_leader_sql))
        .selectExpr("node", "chosen.node AS other_node")
    )


def _pair_sorted_neighbours(members: DataFrame, stars: DataFrame) -> DataFrame:
    """Pair adjacent nodes in each sorted bucket as ``node`` and ``other_node`` if their stars differ.

    The stars are returned as ``left`` and ``right``. Nodes already in one star produce no pairs.
    """
    # Break ties by hash so that nodes with equal paths are ordered differently in each bucket.
    members = members.withColumn("lot", xxhash64("bucket", "node"))
    buckets = OrderedGroups.of(members, ["bucket"], ["path", "lot"])
    members = members.join(stars, "node", "left").withColumn(
        "star", coalesce("star", "node")
    )
    adjacent_pairs = buckets.scan(members, before=lag("node"), other_star=lag("star"))
    return adjacent_pairs.where("star != other_star").selectExpr(
        *("least(node, before) AS node", "greatest(node, before) AS other_node"),
        *("least(star, other_star) AS left", "greatest(star, other_star) AS right"),
    )


def _prefilter_candidates(
    pairs: DataFrame, signatures: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Checkpoint pairs that pass the length and bag filters, with the bags' Hamming ``distance``."""
    distance_terms = (
        f"bit_count(bag[{i}] ^ other_bag[{i}])" for i in range(BAG_BITS // 64)
    )
    return checkpoint_to_parquet(
        pairs.join(signatures, "node")
        .join(signatures.toDF("other_node", "other_length", "other_bag"), "other_node")
        .where(_length_filter(method))
        .select(*pairs.columns, expr(" + ".join(distance_terms)).alias("distance"))
        .where(col("distance") <= method.max_bag_distance())
        .distinct()
    )


def _length_filter(method: OrderMinHash) -> Column:
    shorter = least("length", "other_length")
    longer = greatest("length", "other_length")
    return shorter >= longer * method.similarity - EPSILON


def _nodes_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*_NODE_PAIR_COLUMNS)).alias("node"))


def _tokenize_nodes(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Checkpoint the hashed ``words`` of each distinct ``node``."""
    nodes = checkpoint_to_parquet(
        repartition_round_robin(nodes.select("node").distinct())
    )
    node_texts = texts.drop("doc_id").join(broadcast_if_small(nodes), "node").distinct()
    return checkpoint_to_parquet(
        map_batches(
            repartition_round_robin(node_texts),
            _hash_words_batch,
            "node binary, words binary",
        )
    )


def _resolve_stars(star_edges: DataFrame) -> DataFrame:
    """Assign a ``star`` to each ``node`` that is similar to its centre.

    A centre may itself point to a higher-weight centre. Pointer jumping halves the length of these
    chains on each iteration.
    """
    stars = checkpoint_to_parquet(star_edges.selectExpr("node", "other_node AS star"))
    changed = True
    while changed:
        parents = stars.toDF("star", "above")
        updated = stars.join(broadcast_if_small(parents), "star", "left")
        updated = updated.selectExpr("node", "coalesce(above, star) AS star", "above")
        updated, changed = materialise_and_measure(updated, count("above"))
        stars = updated.drop("above")
    return stars


def _link_stars(
    cross_star_pairs: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Link stars ``left`` and ``right`` that have at least one verified similar neighbour pair."""
    closest_pairs = keep_first(
        cross_star_pairs, _STAR_PAIR_COLUMNS, ["distance", "node", "other_node"]
    )
    links = checkpoint_to_parquet(
        _aligned(closest_pairs, words, method).select(*_STAR_PAIR_COLUMNS)
    )
    remaining_pairs = cross_star_pairs.join(
        closest_pairs, ["node", "other_node"], "left_anti"
    )
    extra_links = _aligned(
        remaining_pairs.join(links, _STAR_PAIR_COLUMNS, "left_anti"), words, method
    )
    return links.union(extra_links.select(*_STAR_PAIR_COLUMNS))


def _find_missing_links(
    members: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    method: OrderMinHash,
) -> DataFrame:
    """Link all components ``left`` and ``right`` that have similar texts in the same bucket."""
    unresolved = _get_unresolved_members(members, components)
    is_large_bucket = col("count") > _SCREENED_BUCKET
    pairs = _find_parity_candidates(
        _group_buckets_by_node(unresolved.where(~is_large_bucket)), sketches, method
    )
    if not (large_bucket_members := unresolved.where(is_large_bucket)).isEmpty():
        pairs = pairs.union(
            _find_large_bucket_candidates(
                _group_buckets_by_node(large_bucket_members), texts, method
            )
        ).distinct()
    pairs = checkpoint_to_parquet(pairs)
    words = _tokenize_nodes(texts, _nodes_of(pairs))
    candidates = checkpoint_to_parquet(_passing(pairs, words, method.may_be_similar))
    return checkpoint_to_parquet(
        _aligned(candidates, words, method)
        .join(components.selectExpr("node", "component AS left"), "node")
        .join(
            components.selectExpr("node AS other_node", "component AS right"),
            "other_node",
        )
    )


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Checkpoint the members of multi-component buckets, with ``component`` hashed to a bigint."""
    hashed_components = components.withColumn("component", xxhash64("component"))
    labelled_members = checkpoint_to_parquet(
        members.drop("path").join(hashed_components, "node")
    )
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    mixed_buckets = (
        labelled_members.groupBy("bucket")
        .agg(has_multiple_components)
        .where("mixed")
        .drop("mixed")
    )
    return checkpoint_to_parquet(
        lookup_join(labelled_members, mixed_buckets, ["bucket"], "left_semi")
    )


def _group_buckets_by_node(members: DataFrame) -> DataFrame:
    buckets = collect_list("bucket").alias("buckets")
    return checkpoint_to_parquet(members.groupBy("node", "component").agg(buckets))


def _find_parity_candidates(
    nodes: DataFrame, sketches: DataFrame, method: OrderMinHash
) -> DataFrame:
    node_keys = broadcast_if_small(nodes.select("node"))
    parities = (
        sketches.select("node", "length", "parity").join(node_keys, "node").distinct()
    )
    return find_candidate_pairs(nodes.join(parities, "node"), method)


def _find_large_bucket_candidates(
    nodes: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find candidate pairs in large buckets, processing each text once across all its buckets."""
    node_words = checkpoint_to_parquet(
        repartition_round_robin(
            _tokenize_nodes(texts, nodes).join(nodes.drop("buckets"), "node")
        )
    )
    buckets = nodes.drop("component")
    return (
        find_overlapping_pairs(node_words, method)
        .join(buckets, "node")
        .join(buckets.toDF("other_node", "other_buckets"), "other_node")
        .where(arrays_overlap("buckets", "other_buckets"))
        .select(*_NODE_PAIR_COLUMNS)
    )


def _remap_components(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the one it was merged into, if any."""
    joined = lookup_join(rows, mapping.toDF("component", "larger"), ["component"])
    return joined.withColumn("component", coalesce("larger", "component")).drop(
        "larger"
    )


def _aligned(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Keep the pairs whose ``node`` and ``other_node`` are similar."""
    return _passing(pairs, words, method.are_similar)


def _passing(
    pairs: DataFrame, words: DataFrame, test: _SimilarityPredicate
) -> DataFrame:
    joined = pairs.join(words, "node").join(
        words.toDF("other_node", "other_words"), "other_node"
    )
    schema = joined.drop(*_WORD_COLUMNS).schema.toNullable().toDDL()
    return map_batches(
        repartition_round_robin(joined),
        partial(_filter_pairs_batch, test=test),
        schema,
        sized_by="words",
    )


def _assign_class_ids(rows: DataFrame) -> DataFrame:
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "node")
    classes = rows.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    return lookup_join(rows, classes, ["component"]).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        col("size").alias("class_size"),
        (sort_key == col("first")).alias("is_original"),
        col("node").alias("digest"),
    )


def _sketch_batch(batch: pa.RecordBatch, method: OrderMinHash) -> Columns:
    def to_list_array(rows: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )

    sketches = method.sketch(batch["text"])
    return {
        **{name: batch[name] for name in ("doc_id", "node")},
        "length": sketches.length,
        "buckets": to_list_array(sketches.buckets),
        "paths": to_list_array(sketches.paths),
        "bag": to_list_array(sketches.bags),
        "parity": sketches.parities,
    }


def _hash_words_batch(batch: pa.RecordBatch) -> Columns:
    return {"node": batch["node"], "words": to_binary_array(*hash_words(batch["text"]))}


def _filter_pairs_batch(batch: pa.RecordBatch, test: _SimilarityPredicate) -> Columns:
    word_columns = (batch[column].to_pylist() for column in _WORD_COLUMNS)
    mask = [
        test(
            np.frombuffer(left, WORD_HASH_DTYPE), np.frombuffer(right, WORD_HASH_DTYPE)
        )
        for left, right in zip(*word_columns, strict=True)
    ]
    return {
        name: batch[name].filter(mask)
        for name in batch.schema.names
        if name not in _WORD_COLUMNS
    }
