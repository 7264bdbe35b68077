"""Run vectorised Python over a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from martkit.plans.shipping import ship_library
from martkit.sources.schemas import as_schema

# Maps column names to their values, as lists, numpy arrays or Arrow arrays.
Columns = Mapping[str, Any]

BATCH_BYTES = 2 * 1024**2

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which yields columns matching ``schema``."""
    configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            # Workers are reused across tasks, and Arrow's pool would retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``transform`` to batches that hold about ``BATCH_BYTES`` of the column ``sized_by``.

    Worker memory therefore scales with the batch size or the longest value, whichever is larger.
    """
    return map_partitions(
        df,
        lambda batches: map(
            transform, split_batches_by_size(batches, sized_by, BATCH_BYTES)
        ),
        schema,
    )


def repartition_round_robin(df: DataFrame) -> DataFrame:
    """Repartition round-robin into one partition per core.

    This balances expensive Python work after a join and limits the file count for small tables.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``batch_bytes`` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, batch_bytes):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of total size at most ``limit``, or of one oversized item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def configure_workers(spark: SparkSession) -> None:
    """Ship this library to executors and lower the Arrow batch size unless it is already set.

    Each task holds several copies of a batch off-heap, which is costly at Spark's 64 MB default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, str(BATCH_BYTES * 7 // 8))
    ship_library(spark)
