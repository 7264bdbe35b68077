"""Recover rows that arrive behind the watermark.

A straggler is on time by its own timestamps, but is behind the watermark because its file was read
out of order. Spark's stateful operators drop such rows. Here a query unions its raw inputs with its
results, and the sink selects exactly the rows that the operators drop in that batch. Both come from
the same query, so they are consistent in every batch, even after a restart.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, timestamp_millis

from martkit.operators.joins import union_all
from martkit.operators.merge import KeyedTable
from martkit.plans.lineage import cached
from martkit.sources import files
from martkit.streaming.event_time import LatenessPolicy
from martkit.streaming.running import StreamingFlow
from martkit.streaming.sinks import get_checkpoint_path


@dataclass(frozen=True)
class MicroBatch:
    """The ``results`` of batch ``number``, and the ``stragglers`` they omit, keyed by input name.

    Stragglers are the rows whose ``LatenessPolicy.clock`` is at or before the ``watermark``.
    """

    number: int
    results: DataFrame
    stragglers: Mapping[str, DataFrame]
    watermark: Column


def for_each_batch_with_late_rows(
    results_df: DataFrame,
    inputs: Mapping[str, tuple[DataFrame, LatenessPolicy]],
    table: KeyedTable,
    write_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingFlow:
    """Return a flow that writes stateful results and the stragglers of their ``inputs`` to ``table``."""
    checkpoint = get_checkpoint_path(table.root)
    passthrough_dfs = [
        stream.where(~lateness.is_late()).select(
            struct("*").alias(name), lateness.clock().alias("clock")
        )
        for name, (stream, lateness) in inputs.items()
    ]

    def split_and_write(batch_df: DataFrame, batch_id: int) -> None:
        watermark = timestamp_millis(
            lit(_read_late_event_watermark(batch_df.sparkSession, checkpoint, batch_id))
        )
        with cached(
            batch_df.where(isnotnull("result") | (col("clock") <= watermark))
        ) as filtered_df:
            dfs_by_name = {
                name: filtered_df.where(isnotnull(name)).select(f"{name}.*")
                for name in ("result", *inputs)
            }
            # Only tasks that run to completion commit state, so force a full evaluation
            # regardless of what the sink reads.
            filtered_df.count()
            write_batch(
                MicroBatch(batch_id, dfs_by_name.pop("result"), dfs_by_name, watermark)
            )

    combined_df = union_all(
        [results_df.select(struct("*").alias("result")), *passthrough_dfs]
    )
    writer = combined_df.writeStream.outputMode(output_mode).foreachBatch(
        split_and_write
    )
    return StreamingFlow(writer, checkpoint, recovers_stragglers=True)


def _read_late_event_watermark(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> int:
    """Return the watermark a batch uses to drop late rows, from the previous batch's offset log."""
    if not batch_id:
        return 0
    _, metadata, *_ = files.read_text(
        spark, f"{checkpoint}/offsets/{batch_id - 1}"
    ).splitlines()
    return json.loads(metadata)["batchWatermarkMs"]
