"""Deduplicate an at-least-once stream into a log that contains each message exactly once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from martkit.operators.dedup import keep_first
from martkit.operators.merge import KeyedTable
from martkit.plans.lineage import cached
from martkit.streaming.event_time import LatenessPolicy
from martkit.streaming.running import StreamingFlow
from martkit.streaming.salting import NO_SALTING, SaltingConfig
from martkit.streaming.stragglers import MicroBatch, for_each_batch_with_late_rows


def append_deduplicated(
    stream: DataFrame,
    log_table: KeyedTable,
    key_columns: Sequence[str],
    *,
    delivery_id: str,
    arrival_time: str,
    memory: timedelta,
    salting: SaltingConfig = NO_SALTING,
) -> StreamingFlow:
    """Deduplicate ``stream`` on ``key_columns`` and append the new messages to ``log_table``.

    Each message keeps the ``delivery_id`` of one of its deliveries. Spark's state store drops
    duplicates that arrive within ``memory`` of the first delivery, then evicts the key. Remaining
    rows are checked against the matching partitions of ``log_table``, which catches later
    duplicates and retried batches. Key comparison is null-safe. ``arrival_time`` must not be null.
    """
    # Spark evicts a key once the watermark passes it by the delay, so retention is twice the delay.
    policy = LatenessPolicy(
        arrival_time, arrival_time, allowed=timedelta(0), disorder=memory / 2
    )
    deliveries_df = stream.select(*key_columns, delivery_id, arrival_time)
    first_deliveries_df = (
        policy.punctual(deliveries_df)
        .withColumn("salt", salting.one_salt(delivery_id))
        .dropDuplicatesWithinWatermark([*key_columns, "salt"])
        .select(*deliveries_df.columns)
    )

    def write_batch(batch: MicroBatch) -> None:
        batch_df = batch.results.unionByName(batch.stragglers["input"])
        order_by = [arrival_time, delivery_id]
        with cached(
            keep_first(batch_df, key_columns, order_by, [delivery_id])
        ) as deduplicated_df:
            log_table.append_missing(deduplicated_df, key_columns)

    return for_each_batch_with_late_rows(
        first_deliveries_df, {"input": (deliveries_df, policy)}, log_table, write_batch
    )
