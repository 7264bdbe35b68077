"""Write a corpus as bit-packed token shards, and read them back.

A folder contains the shards and a Parquet ``_manifest`` that lists each shard with its starting
token offset in the corpus. The manifest is written last, so it marks the folder as complete.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from martkit.llm import storage
from martkit.llm.bit_packing import ShardReader, ShardWriter
from martkit.llm.corpus import select_id_and_text, variant
from martkit.llm.tokenizing import Vocabulary
from martkit.llm.workers import (
    BATCH_BYTES,
    Columns,
    to_binary_array,
    split_ranges_by_size,
    map_partitions,
    split_batches_by_size,
)
from martkit.session import get_shuffle_partitions
from martkit.sources import files

SHARD_TOKENS = 256 * 1024**2

_MANIFEST_SCHEMA = "shard string, n_tokens bigint, start bigint"
_TOKENS_PER_READ = 1024**2


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents and write them to a new ``folder`` in ascending ``doc_id`` order.

    Every document ends with the end-of-document token; a null or empty text produces only that
    token. Null ids sort last, and rows with duplicate ids are all written, ordered deterministically
    by text. A task rolls over to a new shard once it has written ``shard_tokens`` tokens. Shard
    names and contents are deterministic, so task retries are idempotent.
    """
    uri = storage.create_empty_folder(documents.sparkSession, folder)
    sort_keys = [asc_nulls_last("doc_id"), variant()]
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
    )
    write_partition = partial(
        _write_shards,
        vocabulary=vocabulary,
        bits=vocabulary.id_bits(),
        uri=uri,
        limit=shard_tokens,
    )
    shards = map_partitions(sorted_df, write_partition, "shard string, n_tokens bigint")
    # An unpartitioned window is safe here because there is only one row per shard.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    manifest = shards.withColumn("start", cumulative_tokens - col("n_tokens"))
    manifest.write.parquet(f"{folder}/_manifest/shards")


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    bits: int,
    uri: str,
    limit: int,
) -> Iterator[Columns]:
    remaining_batches = split_batches_by_size(batches, "text", min(BATCH_BYTES, limit))
    for shard_index, first_batch in enumerate(remaining_batches):
        shard_name = (
            f"part-{TaskContext.get().partitionId():08}-{shard_index:06}.tokens"
        )
        with storage.create_file(f"{uri}/{shard_name}") as stream:
            writer = ShardWriter(stream, bits)
            for batch in chain([first_batch], remaining_batches):
                writer.add(batch["doc_id"], *vocabulary.encode(batch["text"]))
                if writer.n_tokens >= limit:
                    break
            writer.finish()
        yield {"shard": [shard_name], "n_tokens": [writer.n_tokens]}


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``shard`` in a folder with its ``n_tokens`` and ``start`` offset in the corpus."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset in the corpus and token ``ids``.

    Token ids are little-endian 32-bit integers. A corrupt block fails the query.
    """
    shards = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    read_partition = partial(_read_shards, uri=files.qualified_uri(spark, folder))
    return map_partitions(
        shards, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _read_shards(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[Columns]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with storage.open_file(f"{uri}/{shard['shard']}") as stream:
            reader = ShardReader(stream)
            lengths = reader.bounds[1:] - reader.bounds[:-1]
            for start, stop in split_ranges_by_size(lengths, _TOKENS_PER_READ):
                offsets = reader.bounds[start : stop + 1]
                yield {
                    "doc_id": reader.doc_ids[start:stop],
                    "start": shard["start"] + offsets[:-1],
                    "ids": to_binary_array(
                        reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
