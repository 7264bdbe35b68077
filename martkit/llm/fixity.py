"""Audit replicas of a WARC archive with Merkle trees.

Each replica is read once, in place, and summarised as a persisted tree:

    root > file group > file > 16 MiB range > 256 KiB range > record

A node's digest covers its children in order, and a record belongs to the ranges in which it starts.
The tree structure depends only on file names and offsets, so local corruption does not affect other
branches. An audit compares the roots, then descends level by level into mismatched nodes only.
"""

import hashlib
from collections.abc import Generator, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from martkit.functions.columns import first_matching_label
from martkit.llm.warc import describe_segment, map_files
from martkit.llm.warc_format import Segment
from martkit.llm.workers import repartition_round_robin
from martkit.operators.joins import broadcast_if_small, union_with_label
from martkit.plans.lineage import materialise
from martkit.session import run_concurrently
from martkit.sources.files import create_scratch_folder

FILE_GROUPS = 1024
# Tree levels within a file. Offsets that differ only in this many low bits share a node.
LEVEL_BITS = {"file": 63, "wide": 24, "narrow": 18, "record": 0}

_LEAF_PREFIX, _NODE_PREFIX = b"\x00", b"\x01"
_DETAIL_COLUMNS = ("length", "record_id", "url")
_NODE_SCHEMA = """file string, offset bigint, digest binary, length bigint, intact boolean,
    record_id string, url string, level string"""


@dataclass(frozen=True)
class MerkleTree:
    """The persisted Merkle tree of one replica."""

    spark: SparkSession
    folder: str

    def root(self) -> str:
        """Return the hex digest of the whole replica."""
        return self.groups().agg(_hash_children("file_group")).first().digest.hex()

    def groups(self) -> DataFrame:
        """Return the ``digest`` of each ``file_group``."""
        reader = self.spark.read.schema("file_group bigint, digest binary")
        return reader.parquet(f"{self.folder}/groups")

    def level(self, name: str) -> DataFrame:
        """Return the nodes of a level, each with its ``file``, start ``offset`` and ``digest``."""
        reader = self.spark.read.schema(f"file_group bigint, {_NODE_SCHEMA}")
        return reader.parquet(f"{self.folder}/nodes").where(col("level") == name)


def build_tree(
    spark: SparkSession, archive: str, folder: str | None = None
) -> MerkleTree:
    """Build a Merkle tree over every byte of the WARC files in ``archive`` and write it to ``folder``.

    A file's nodes are computed while it is read, so only one row per file is shuffled.
    """
    tree = MerkleTree(spark, folder or create_scratch_folder(spark))
    nodes = map_files(spark, archive, _build_subtree, _NODE_SCHEMA)
    nodes = nodes.withColumn("file_group", pmod(xxhash64("file"), lit(FILE_GROUPS)))
    nodes.write.parquet(f"{tree.folder}/nodes", partitionBy="level")
    groups = tree.level("file").groupBy("file_group").agg(_hash_children("file"))
    groups.repartition(1).write.parquet(f"{tree.folder}/groups")
    return tree


def diff_merkle_trees(primary: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return the records that differ between two replicas.

    Columns are ``file``, ``offset``, ``length``, ``record_id``, ``url`` and ``finding``. The finding
    is 'primary_damaged', 'replica_damaged' or 'both_damaged' for bytes that are not a valid record,
    'altered' for two valid records that differ, 'missing' for a record only in the primary, 'extra'
    for one only in the replica, and 'moved' for one at a different offset in the same file.
    Identical or both-empty replicas produce no rows, nor does corruption that is the same in both.
    """
    mismatched_groups = []
    if primary.root() != replica.root():
        primary_digests, replica_digests = (
            dict(tree.groups().collect()) for tree in (primary, replica)
        )
        mismatched_groups = [
            group
            for group in primary_digests | replica_digests
            if primary_digests.get(group) != replica_digests.get(group)
        ]

    def read_candidate_nodes(level: str) -> DataFrame:
        nodes = union_with_label(
            "is_ours", {True: primary.level(level), False: replica.level(level)}
        )
        # Predicate pushdown lets the Parquet reader skip row groups that hold only matching files.
        return nodes.where(col("file_group").isin(mismatched_groups))

    mismatches = _find_mismatches(read_candidate_nodes("file"))
    for parent_level, child_level in pairwise(LEVEL_BITS):
        parents = materialise(
            repartition_round_robin(mismatches.selectExpr("file", "offset AS parent"))
        )
        parent_offset = shiftleft(
            shiftright("offset", LEVEL_BITS[parent_level]), LEVEL_BITS[parent_level]
        )
        children = read_candidate_nodes(child_level).withColumn("parent", parent_offset)
        mismatches = _find_mismatches(
            children.join(broadcast_if_small(parents), ["file", "parent"])
        )
    return _classify_mismatches(mismatches)


def audit_replicas(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Build Merkle trees for two archive folders and return their differences."""
    build_tasks = (
        partial(build_tree, spark, archive) for archive in (primary, replica)
    )
    return diff_merkle_trees(*run_concurrently(spark, *build_tasks))


def _build_subtree(
    name: str, stretches: Iterable[Segment], depth: int = 0, offset: int = 0
) -> Generator[dict, None, bytes]:
    """Yield the nodes of a subtree in post-order and return its root digest."""
    level, *lower_levels = list(LEVEL_BITS)[depth:]
    node = {"file": name, "offset": offset, "level": level}
    if lower_levels:
        bits = LEVEL_BITS[lower_levels[0]]
        hasher = hashlib.sha256(_NODE_PREFIX)
        for start, child_segments in groupby(
            stretches, lambda segment: segment.offset >> bits << bits
        ):
            child_digest = yield from _build_subtree(
                name, child_segments, depth + 1, start
            )
            hasher.update(start.to_bytes(8) + child_digest)
    else:
        (segment,) = (segment for segment in stretches if segment.length)
        node = node | describe_segment(segment)
        hasher = hashlib.sha256(_LEAF_PREFIX + segment.sha256)
    yield node | {"digest": hasher.digest()}
    return hasher.digest()


def _hash_children(name: str) -> Column:
    children = to_json(sort_array(collect_list(struct(name, "digest")))).cast("binary")
    return unhex(sha2(concat(lit(_NODE_PREFIX), children), 256)).alias("digest")


def _pair_replica_nodes(nodes: DataFrame, *keys: str) -> DataFrame:
    """Pair nodes by file, offset and ``keys`` as ``ours`` (primary) and ``theirs`` (replica)."""
    node = struct("digest", "intact", *_DETAIL_COLUMNS)
    is_primary = col("is_ours")
    return nodes.groupBy("file", "offset", *keys).agg(
        F.max(when(is_primary, node)).alias("ours"),
        F.max(when(~is_primary, node)).alias("theirs"),
    )


def _find_mismatches(nodes: DataFrame) -> DataFrame:
    return _pair_replica_nodes(nodes).where("NOT ours.digest <=> theirs.digest")


def _classify_mismatches(records: DataFrame) -> DataFrame:
    """Assign a finding to each mismatch. Moved records are reported at their primary offset."""
    sides = explode(create_map(lit(True), "ours", lit(False), "theirs"))
    nodes = records.select("file", "offset", sides.alias("is_ours", "node"))
    nodes = nodes.where("node IS NOT NULL").select("*", "node.*")
    digest_window = Window.partitionBy("file", "digest")
    on_both_sides = F.min("is_ours").over(digest_window) != F.max("is_ours").over(
        digest_window
    )
    nodes = nodes.withColumn("moved", col("intact") & on_both_sides).where(
        "is_ours OR NOT moved"
    )
    finding_conditions = {
        "moved": col("moved"),
        "both_damaged": expr("NOT ours.intact AND NOT theirs.intact"),
        "primary_damaged": ~col("ours.intact"),
        "replica_damaged": ~col("theirs.intact"),
        "missing": isnull("theirs"),
        "extra": isnull("ours"),
    }
    return _pair_replica_nodes(nodes, "moved").select(
        "file",
        "offset",
        *(
            coalesce(f"ours.{column}", f"theirs.{column}").alias(column)
            for column in _DETAIL_COLUMNS
        ),
        first_matching_label(finding_conditions, "altered").alias("finding"),
    )
