"""Write web pages to WARC archives, and read archives, including corrupt ones, as DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from martkit.llm import storage, warc_format
from martkit.llm.workers import BATCH_BYTES, Columns, map_batches, map_partitions
from martkit.plans.lineage import materialise
from martkit.sources import files
from martkit.sources.schemas import as_schema

FILE_BYTES = 1024**3
COPY_BYTES = 1024**2

# Takes a file name and the file's segments, and yields rows.
FileReader = Callable[[str, Iterator[warc_format.Segment]], Iterable[dict]]

_BYTES_PER_ROW = 500
_SEGMENT_SCHEMA = """file string, offset bigint, length bigint, intact boolean, record_type string,
    record_id string, url string, block binary"""
_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}


def write_warc(
    pages: DataFrame, folder: str, captured: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new folder and return a row per ``file``.

    Every row becomes a 'resource' record, including duplicates. Null HTML is written as an empty
    block, and a missing URL falls back to the record id. Records are partitioned and sorted by
    content, so task retries are idempotent. A task rolls over to a new file after ``file_bytes``.
    """
    uri = storage.create_empty_folder(pages.sparkSession, folder)
    pages = pages.select(col("page_id").cast("string"), "url", "html")
    encode_batch = partial(_encode, captured=captured)
    records = map_batches(pages, encode_batch, "record binary", sized_by="html")
    records = records.repartition("record").sortWithinPartitions(
        xxhash64("record"), "record"
    )
    write_partition = partial(_write_files, uri=uri, limit=file_bytes)
    return materialise(
        map_partitions(records, write_partition, "file string, length bigint")
    )


def _encode(batch: pa.RecordBatch, captured: datetime) -> Columns:
    pages = zip(*batch.to_pydict().values(), strict=True)
    return {"record": [warc_format.encode_resource(*page, captured) for page in pages]}


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, limit: int
) -> Iterator[Columns]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    for file_index, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():08}-{file_index:06}.warc.gz"
        bytes_written = 0
        with storage.create_file(f"{uri}/{name}") as stream:
            for record in chain([first_record], records):
                bytes_written += stream.write(record)
                if bytes_written >= limit:
                    break
        yield {"file": [name], "length": [bytes_written]}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return every record and corrupt segment in the .warc and .warc.gz files under ``folder``.

    Each row has the ``file`` path relative to the folder, an ``offset``, a ``length`` and an
    ``intact`` flag. Intact rows also have a ``record_type``, ``record_id``, ``url`` and ``block``.
    """
    return map_files(spark, folder, _describe_file, _SEGMENT_SCHEMA)


def map_files(
    spark: SparkSession, folder: str, read: FileReader, schema: str
) -> DataFrame:
    """Map each WARC file under ``folder`` to rows. Files are streamed, so they can be any size."""
    root = files.qualified_uri(spark, folder)
    columns = as_schema(schema).names
    scan_partition = partial(_scan_files, root=root, read=read, columns=columns)
    return map_partitions(_list_files(spark, folder), scan_partition, schema)


def replicate(
    spark: SparkSession,
    folder: str,
    target: str,
    transform_chunk: Callable[[bytes], bytes] = bytes,
) -> DataFrame:
    """Copy the WARC files under ``folder`` to a new ``target`` folder and return a row per ``file``.

    Each chunk of ``COPY_BYTES`` passes through ``transform_chunk``, which can throttle the copy or
    corrupt it for fault injection. A retried task copies its files again from the start.
    """
    source_uri = files.qualified_uri(spark, folder)
    target_uri = storage.create_empty_folder(spark, target)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name, source_stream in _open_files(batches, source_uri):
            with storage.create_file(f"{target_uri}/{quote(name)}") as target_stream:
                while chunk := source_stream.read(COPY_BYTES):
                    target_stream.write(transform_chunk(chunk))
            yield {"file": [name]}

    return materialise(
        map_partitions(_list_files(spark, folder), copy_files, "file string")
    )


def describe_segment(segment: warc_format.Segment) -> dict:
    """Return a segment's byte range, ``intact`` flag and, if intact, its identifying headers."""
    headers = segment.headers or {}
    metadata = {
        "offset": segment.offset,
        "length": segment.length,
        "intact": bool(headers),
    }
    return metadata | {
        column: headers.get(field) for column, field in _HEADER_BY_COLUMN.items()
    }


def _describe_file(
    name: str, stretches: Iterator[warc_format.Segment]
) -> Iterator[dict]:
    return (
        {"file": name, "block": segment.block, **describe_segment(segment)}
        for segment in stretches
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select(
        "_metadata.file_path"
    )


def _open_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[tuple[str, BinaryIO]]:
    """Open each listed file in turn, yielding its path relative to the ``root`` URI and a stream."""
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        path, root_path = (unquote(urlsplit(location).path) for location in (uri, root))
        with storage.open_file(uri) as stream:
            yield path.removeprefix(root_path).lstrip("/"), stream


def _scan_files(
    batches: Iterator[pa.RecordBatch], root: str, read: FileReader, columns: list[str]
) -> Iterator[Columns]:
    for name, stream in _open_files(batches, root):
        for rows in _batch_rows(
            read(name, warc_format.scan(stream, name.endswith(".gz")))
        ):
            yield {column: [row.get(column) for row in rows] for column in columns}


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += _BYTES_PER_ROW + len(row.get("block") or b"")
        if size_bytes >= BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch
