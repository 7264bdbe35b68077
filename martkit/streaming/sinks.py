"""Idempotent streaming sinks whose cost is proportional to the batch size.

Spark replays a batch if it stopped between writing the output and committing the checkpoint. Final
rows go to Spark's file sink, which handles replays. Upserts are naturally idempotent. Rows that
accumulate across batches store the id of the last batch they include.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martkit.operators.merge import KeyedTable, MergeFunction, upsert
from martkit.plans.lineage import cached
from martkit.session import session_settings
from martkit.sources.tables import Table
from martkit.streaming.running import StreamingFlow

BatchWriter = Callable[[DataFrame, int], None]

LAST_BATCH_COLUMN = "last_batch"

# A stateful stream disables adaptive query execution, and Spark then ignores rebalance hints, so
# every task would write a file to every table partition. A batch is planned before it reaches the
# sink, so enabling AQE there does not affect the state partitioning.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def get_checkpoint_path(folder: str) -> str:
    """Return the checkpoint location of the stream that writes to ``folder``."""
    return f"{folder}/_checkpoint"


def to_parquet_sink(stream: DataFrame, path: str) -> StreamingFlow:
    """Append final rows, exactly once, to a plain Parquet folder."""
    return StreamingFlow(
        stream.writeStream.format("parquet").option("path", path),
        get_checkpoint_path(path),
    )


def read_parquet_sink(stream: DataFrame, path: str) -> DataFrame:
    """Read the rows that ``to_parquet_sink`` has written so far, using the stream's schema."""
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    table: KeyedTable | Table,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> StreamingFlow:
    """Return a flow that writes to ``table`` with ``write_batch`` and checkpoints under its root."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with session_settings(batch_df.sparkSession, _AQE_SETTINGS), cached(batch_df):
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_cached)
    return StreamingFlow(writer, get_checkpoint_path(table.root))


def make_upsert_writer(table: KeyedTable, keys: Sequence[str]) -> BatchWriter:
    """Return a batch writer that upserts each batch into ``table`` on ``keys``."""
    return lambda batch_df, _: table.merge(
        batch_df, lambda stored_df, new_df: upsert(stored_df, new_df, keys)
    )


def upsert_into(
    stream: DataFrame, table: KeyedTable, keys: Sequence[str]
) -> StreamingFlow:
    """Upsert the latest value of each aggregate, writing only those that a batch changed."""
    return for_each_batch(stream, table, make_upsert_writer(table, keys), "update")


def is_batch_applied(stored_df: DataFrame, batch_id: int) -> bool:
    """Return whether an earlier attempt already merged the batch into ``stored_df``."""
    return not stored_df.where(col(LAST_BATCH_COLUMN) >= batch_id).isEmpty()


def merge_batch(
    table: KeyedTable, batch_df: DataFrame, batch_id: int, merge_fn: MergeFunction
) -> None:
    """Merge ``batch_df`` into ``table``, unless the batch has already been applied.

    ``merge_fn`` must set each output row's ``LAST_BATCH_COLUMN`` to the maximum of its input rows.
    """

    def merge_if_not_applied(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            stored_df
            if is_batch_applied(stored_df, batch_id)
            else merge_fn(stored_df, new_df)
        )

    table.merge(
        batch_df.withColumn(LAST_BATCH_COLUMN, lit(batch_id).cast("bigint")),
        merge_if_not_applied,
    )
