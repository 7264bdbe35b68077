"""Event-time window and session aggregations that are correct regardless of file order."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from martkit.functions.columns import named
from martkit.functions.dates import MICROSECOND, interval_literal
from martkit.operators.joins import union_with_label, union_all
from martkit.operators.merge import (
    IS_DELETE_COLUMN,
    KeyedTable,
    apply_changes,
    join_old_and_new,
)
from martkit.plans.lineage import cached
from martkit.streaming.event_time import (
    LatenessPolicy,
    from_clock_time,
    overlap_window,
    time_window,
)
from martkit.streaming.running import StreamingFlow
from martkit.streaming.sinks import (
    LAST_BATCH_COLUMN,
    merge_batch,
    for_each_batch,
    is_batch_applied,
)
from martkit.streaming.stragglers import MicroBatch, for_each_batch_with_late_rows


def window_totals(
    stream: DataFrame,
    table: KeyedTable,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    *,
    lateness: LatenessPolicy,
    size: timedelta,
    slide: timedelta | None = None,
) -> StreamingFlow:
    """Maintain the ``sums`` of on-time rows per ``window_start``, ``window_end`` and ``keys``.

    Open windows are held in Spark's state store and written whenever they change. Once the
    watermark evicts a window, stragglers are added to its stored totals instead.
    """
    bounds = {
        "window_start": from_clock_time("window.start"),
        "window_end": from_clock_time("window.end"),
    }
    merge_keys = [*bounds, *keys]

    def aggregate_windows(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(time_window("clock", size, slide), *keys)
        return grouped.agg(*named(sums)).withColumns(bounds)

    def merge_totals(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            old = col(f"old.{name}")
            new = col(f"new.{name}")
            return when(col("new.is_whole"), new).otherwise(
                coalesce(old + new, old, new)
            )

        last_batch = greatest(f"old.{LAST_BATCH_COLUMN}", f"new.{LAST_BATCH_COLUMN}")
        columns = {
            **{name: merge_column(name) for name in sums},
            LAST_BATCH_COLUMN: last_batch,
        }
        return join_old_and_new(stored_df, changes_df, merge_keys).select(
            *merge_keys, *named(columns)
        )

    def write_batch(batch: MicroBatch) -> None:
        late_totals_df = aggregate_windows(
            batch.stragglers["input"].withColumn("clock", lateness.clock())
        )
        late_totals_df = late_totals_df.where(
            col("window.end") <= batch.watermark
        ).drop("window")
        changes_df = union_with_label(
            "is_whole", {True: batch.results, False: late_totals_df}
        )
        merge_batch(table, changes_df, batch.number, merge_totals)

    results_df = aggregate_windows(lateness.punctual(stream)).drop("window")
    return for_each_batch_with_late_rows(
        results_df, {"input": (stream, lateness)}, table, write_batch, "update"
    )


def session_totals(
    stream: DataFrame,
    table: KeyedTable,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    *,
    time: str,
    gap: timedelta,
) -> StreamingFlow:
    """Maintain the sums of ``amounts`` per key and session. A session ends ``gap`` after its last row.

    Rows are accepted however late they arrive and may merge two sessions, so the table itself holds
    the state. Partition it by the period of ``session_end``. A batch then reads the sessions that
    end after its earliest row, and rewrites only the partitions in which a session changed.
    """

    def merge_sessions(df: DataFrame) -> DataFrame:
        inclusive_end = col("session_end") - interval_literal(MICROSECOND)
        return df.groupBy(*keys, overlap_window("session_start", inclusive_end)).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in amounts),
            F.max(LAST_BATCH_COLUMN).alias(LAST_BATCH_COLUMN),
            collect_list("stored_end").alias("absorbed"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.withColumn(LAST_BATCH_COLUMN, lit(batch_id).cast("bigint"))
        starts_df = new_df.selectExpr("session_start AS session_end")
        stored_df = (
            table.from_first_partition_of(starts_df)
            if table.exists()
            else new_df.limit(0)
        )
        if is_batch_applied(stored_df, batch_id):
            return
        sessions_df = merge_sessions(
            union_all([new_df, stored_df.withColumn("stored_end", col("session_end"))])
        )
        with cached(
            sessions_df.where(col(LAST_BATCH_COLUMN) == batch_id)
        ) as changed_df:
            superseded_df = changed_df.select(
                *keys, explode("absorbed").alias("session_end")
            )
            changes = {False: changed_df.select(*new_df.columns), True: superseded_df}
            merge_fn = partial(apply_changes, keys=[*keys, "session_end"])
            table.merge(union_with_label(IS_DELETE_COLUMN, changes), merge_fn)

    bounds = {
        "session_start": col(time),
        "session_end": col(time) + interval_literal(gap),
    }
    single_row_sessions_df = stream.where(isnotnull(time)).select(
        *keys, *named({**bounds, **amounts})
    )
    return for_each_batch(single_row_sessions_df, table, write_batch)
