"""File layouts for data skipping: range partitioning, bucketing, Z-ordering and compaction."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from martkit.errors import DataQualityError
from martkit.functions.columns import all_of, first_matching_label
from martkit.operators.joins import lookup_join
from martkit.operators.profiling import row_checksum
from martkit.plans.skew import cut_text, find_range_index
from martkit.sources import files
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import Table

TARGET_FILE_BYTES = 256 * 1024**2

_FILE_PATH_COLUMN = "_metadata.file_path"
_RANK_BITS = 8
_SAMPLES_PER_RANK = 20


@dataclass(frozen=True)
class RangePartitions:
    """Named ranges of ``column``, each with an inclusive lower and an exclusive upper bound."""

    column: str
    ranges: Mapping[str, tuple[Any, Any]]

    def name(self) -> Column:
        """Return each row's partition name, or null if no range matches."""
        return first_matching_label(
            {name: self._holds(*bounds) for name, bounds in self.ranges.items()}
        )

    def read(self, table: Table, start: Any, end: Any) -> DataFrame:
        """Read the rows in ``[start, end)``, pruning partitions that do not overlap that range."""
        names = [
            name
            for name, (low, high) in self.ranges.items()
            if low < end and start < high
        ]
        return table.read().where(
            col(table.partition_by).isin(names) & self._holds(start, end)
        )

    def _holds(self, start: Any, end: Any) -> Column:
        return (col(self.column) >= start) & (col(self.column) < end)


@dataclass(frozen=True)
class BucketedTable:
    """A catalog table stored at ``path`` and bucketed by ``key`` into ``buckets`` buckets."""

    name: str
    path: str
    key: str
    buckets: int

    def create(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Write the table, allowing multiple files per bucket so tasks can write in parallel.

        With ``sort_by``, a bucket's files are sorted and cover disjoint ranges.
        """
        writer = rows.write
        if sort_by:
            bucket_id = pmod(F.hash(self.key), lit(self.buckets))
            writer = rows.repartitionByRange(
                bucket_id, *sort_by, self.key
            ).write.sortBy(*sort_by)
        writer.bucketBy(self.buckets, self.key).saveAsTable(
            self.name, "parquet", path=self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the bucketed table, so joins and aggregations on the key avoid a shuffle.

        A bucketed scan runs one task per bucket, so ``buckets`` should scale with the table size.
        """
        return spark.table(self.name)


def repartition_by_z_order(
    rows: DataFrame, columns: Sequence[str], tiebreak: str, file_count: int
) -> DataFrame:
    """Z-order rows into ``file_count`` partitions, each with a narrow range in all ``columns``.

    Each column is mapped to its rank among sampled quantiles, so strings, dates and skewed
    numbers carry equal weight. Rows are then sorted by the interleaved bits of those ranks.
    """
    if len(columns) * _RANK_BITS > 63:
        raise ValueError("too many columns to interleave")
    ranks = {
        f"_rank_{name}": rank for name, rank in _quantile_ranks(rows, columns).items()
    }
    bit_exprs = [
        f"shiftleft(bigint(getbit(`{rank}`, {bit})), {bit * len(ranks) + axis})"
        for axis, rank in enumerate(ranks)
        for bit in range(_RANK_BITS)
    ]
    return (
        rows.withColumns(ranks)
        .withColumn("_z", expr(" | ".join(bit_exprs)))
        .repartitionByRange(file_count, "_z", tiebreak)
        .sortWithinPartitions("_z")
        .select(*rows.columns)
    )


def _quantile_ranks(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Rank each column from 0 to 255, using quantiles from a sample of about 5,000 rows."""
    num_ranks = 1 << _RANK_BITS
    structs_df = rows.select(*(struct(name).alias(name) for name in columns))
    fraction = min(1.0, num_ranks * _SAMPLES_PER_RANK / max(rows.count(), 1))
    sample_df = structs_df.sample(fraction=fraction, seed=0)
    sorted_arrays = [sort_array(collect_list(name)) for name in columns]
    samples = sample_df.agg(
        *(transform(values, cut_text) for values in sorted_arrays)
    ).first()
    ranks = {}
    for name, values in zip(columns, samples, strict=True):
        boundaries = [
            values[len(values) * rank // num_ranks]
            for rank in range(1, num_ranks)
            if values
        ]
        ranks[name] = find_range_index(
            struct(name), boundaries, structs_df.schema[name].dataType
        )
    return ranks


def file_statistics(table_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``min_<column>`` and ``max_<column>`` for each ``file`` of a stored table."""
    min_exprs = [F.min(name).alias(f"min_{name}") for name in columns]
    max_exprs = [F.max(name).alias(f"max_{name}") for name in columns]
    return table_df.groupBy(col(_FILE_PATH_COLUMN).alias("file")).agg(
        *min_exprs, *max_exprs
    )


def file_overlaps_ranges(ranges: Mapping[str, tuple[Any, Any]]) -> Column:
    """Return a predicate on ``file_statistics`` for files overlapping all inclusive ``ranges``."""
    return all_of(
        (col(f"min_{name}") <= high) & (col(f"max_{name}") >= low)
        for name, (low, high) in ranges.items()
    )


def audit_partitions(table_df: DataFrame, partition_column: str) -> DataFrame:
    """Return each partition's ``file_count``, ``row_count`` and a ``checksum`` of its rows."""
    per_file_df = table_df.groupBy(partition_column, _FILE_PATH_COLUMN).agg(
        count("*").alias("row_count"), row_checksum(table_df.columns).alias("checksum")
    )
    return per_file_df.groupBy(partition_column).agg(
        count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.sum("checksum").alias("checksum"),
    )


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> dict[Any, tuple[int, int]]:
    """Rewrite a partitioned table into files of about ``target_bytes``.

    The new files are published only after every partition's row count and checksum are verified.
    The old files are retained. Returns the file counts before and after, by partition value.
    """
    partition_column = table.partition_by
    manifest = table.manifest()
    if not manifest.folders:
        return {}
    df = table.read(manifest)
    before = _collect_audits(df, partition_column)
    total_bytes = sum(
        files.size_in_bytes(table.spark, path) for path in table.paths(manifest)
    )
    rows_per_file = (
        target_bytes * sum(audit.row_count for audit in before.values()) / total_bytes
    )
    target_file_counts = {
        value: min(audit.file_count, math.ceil(audit.row_count / rows_per_file))
        for value, audit in before.items()
    }
    staged = table.stage(spread_over_files(df, partition_column, target_file_counts))
    after = _collect_audits(table.read(staged), partition_column)
    if _get_partition_fingerprints(after) != _get_partition_fingerprints(before):
        raise DataQualityError(f"compaction changed the rows of {table.root}")
    table.publish(staged, **manifest.notes)
    return {
        value: (audit.file_count, after[value].file_count)
        for value, audit in before.items()
    }


def spread_over_files(
    rows: DataFrame, column: str, file_counts: Mapping[Any, int]
) -> DataFrame:
    """Repartition so that each value of ``column`` gets one dedicated task per output file."""
    offsets = [0, *accumulate(file_counts.values())]
    schema = (
        StructType([rows.schema[column]])
        .add("_first", "integer")
        .add("_files", "integer")
    )
    task_ranges = zip(file_counts, offsets[:-1], file_counts.values(), strict=True)
    # The lookup table is small: one literal row per table partition.
    joined_df = lookup_join(
        rows, create_literal_df(rows.sparkSession, task_ranges, schema), [column]
    )
    partition_id = col("_first") + pmod(F.hash(*rows.columns), "_files")
    return joined_df.repartitionById(max(1, offsets[-1]), partition_id).select(
        *rows.columns
    )


def _collect_audits(table_df: DataFrame, partition_column: str) -> dict[Any, Row]:
    return {
        audit[partition_column]: audit
        for audit in audit_partitions(table_df, partition_column).collect()
    }


def _get_partition_fingerprints(audits: Mapping[Any, Row]) -> dict[Any, tuple]:
    return {value: (audit.row_count, audit.checksum) for value, audit in audits.items()}
