"""Custom stateful processing on Spark's state store, with event-time timeouts.

The update function takes the buffered state rows, the new rows and the watermark, which is the
maximum arrival time of all previous batches. It returns the rows to emit, the rows to retain, and a
timeout at which to be called again if no more rows arrive. Empty state is removed. If the new rows'
arrival times are already past that timeout, it fires immediately, so a backlog never enters state.

A call from Spark to Python costs far more than processing a row. State is therefore stored per
shard of many keys, and the update function is vectorised. Only shards with new rows or an expired
timeout are read and written. All columns are non-null integers, and times come from ``to_micros``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    pmod,
    timestamp_millis,
    unix_micros,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martkit.errors import LoadError
from martkit.functions.columns import ColumnOrName, to_column, named
from martkit.functions.dates import (
    MICROSECOND,
    interval_literal,
    timestamp_ntz_literal,
    ntz_to_timestamp,
)
from martkit.plans.shipping import ship_library
from martkit.sources import files
from martkit.streaming.sinks import get_checkpoint_path

MIN_SHARDS = 128
# Large enough to amortise the Python call overhead, small enough to let a stream grow many times over.
ROWS_PER_SHARD = 2**15

# Spark's timeouts are in milliseconds since 1970. Reinterpreting them as microseconds since 1900
# gives them full timestamp precision, for arrival times up to the year 2190.
_EPOCH = datetime(1900, 1, 1)
_MAX_MICROS = (2**63 - 1) // 1000
_ARRIVAL_COLUMN = "_arrived"


@dataclass(frozen=True)
class StateUpdate:
    """The rows to ``emit``, the rows to ``keep`` in state, and their timeout in microseconds."""

    emit: pd.DataFrame
    keep: pd.DataFrame
    wake_after: int


UpdateFunction = Callable[[pd.DataFrame, pd.DataFrame, int], StateUpdate]
PreAggregateFunction = Callable[[pd.DataFrame], pd.DataFrame]


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to integer microseconds since 1900, as used by update functions."""
    return (
        unix_micros(ntz_to_timestamp(time))
        + (datetime(1970, 1, 1) - _EPOCH) // MICROSECOND
    )


def from_micros(value: ColumnOrName) -> Column:
    """Convert the output of ``to_micros`` back to a timestamp."""
    return timestamp_ntz_literal(_EPOCH) + interval_literal(MICROSECOND) * to_column(
        value
    )


def shard_by_id_pair(left: str, right: str, shards: int = MIN_SHARDS) -> Column:
    """Hash id pairs evenly across ``shards``, even if the ids are large, sparse or skewed."""
    return pmod(xxhash64(left, right), lit(shards))


def get_or_init_shard_count(
    spark: SparkSession,
    folder: str,
    count_rows: Callable[[], int],
    min_shards: int = MIN_SHARDS,
) -> int:
    """Return the shard count of the stream that writes to ``folder``.

    A key's state cannot move between shards. The first run therefore derives the count from
    ``count_rows`` and persists it, and it stays fixed for the lifetime of the checkpoint.
    """
    path = f"{folder}/shard_count"
    if not files.exists(spark, path):
        if files.exists(spark, f"{get_checkpoint_path(folder)}/state"):
            raise LoadError(
                f"the shards of {folder} are not known; rebuild in a new folder"
            )
        files.make_folder(spark, folder)
        files.write_text_atomic(
            spark, path, str(max(min_shards, count_rows() // ROWS_PER_SHARD))
        )
    return int(files.read_text(spark, path))


def apply_keyed_state(
    stream: DataFrame,
    advance: UpdateFunction,
    *,
    arrival_time: str,
    counts: Column,
    shards: Mapping[str, Column],
    columns: Mapping[str, ColumnOrName],
    output: Sequence[str],
    condense: PreAggregateFunction = pd.DataFrame.drop_duplicates,
) -> DataFrame:
    """Apply the update function ``advance`` to the ``columns`` of rows matching ``counts``.

    Rows with equal ``shards`` values share state. Every row advances the watermark, even if it is
    filtered out. The watermark drops no rows, so ``advance`` must handle out-of-order files itself.
    Returns the emitted rows, with the bigint columns listed in ``output``.

    Before the shuffle, ``condense`` filters each Arrow batch to the rows that ``advance`` may need,
    so the rest do not skew a shard. By default it deduplicates. It sees only one Arrow batch at a
    time, so ``advance`` must still ignore the rows that it would drop.
    """
    ship_library(stream.sparkSession)
    arrival_micros = least(greatest(to_micros(arrival_time), lit(1)), lit(_MAX_MICROS))
    watermarked_df = stream.withColumn(
        "_clock", timestamp_millis(arrival_micros)
    ).withWatermark("_clock", "0 days")
    # Spark drops late rows by the column with the watermark metadata, so put it on one that is never late.
    never_late = lit(2**63 - 1).alias(
        "_never_late", metadata=watermarked_df.schema["_clock"].metadata
    )
    # Referencing the watermark column prevents the filter from being pushed below the watermark.
    filtered_df = watermarked_df.where(counts | (unix_millis("_clock") < 0))
    input_df = filtered_df.select(
        *named({**shards, **columns, _ARRIVAL_COLUMN: arrival_micros})
    )
    return (
        input_df.mapInArrow(
            partial(_pre_aggregate_batches, condense=condense), input_df.schema
        )
        .select("*", never_late)
        .groupBy(*shards)
        .applyInPandasWithState(
            partial(
                _update_shard_state,
                advance=advance,
                columns=list(columns),
                output=list(output),
            ),
            outputStructType=_bigint_schema(output),
            stateStructType="kept binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )


def read_state_rows(
    spark: SparkSession, checkpoint: str, columns: Sequence[str]
) -> DataFrame:
    """Read the state rows of ``apply_keyed_state`` as of the last batch in ``checkpoint``.

    ``columns`` lists the stream's columns in order. Each task reads one state store partition
    without modifying it, so this is safe while the stream is running.
    """
    ship_library(spark)
    shards = spark.read.load(checkpoint, "statestore").select("value.groupState.kept")
    return shards.mapInArrow(
        partial(_deserialize_state, columns=list(columns)), _bigint_schema(columns)
    )


def _bigint_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _deserialize_state(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch["kept"].to_pylist()), np.int64)
        yield pa.record_batch(list(values.reshape(-1, len(columns)).T), columns)


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch], condense: PreAggregateFunction
) -> Iterator[pa.RecordBatch]:
    return (
        batch.take(condense(batch.to_pandas()).index.to_numpy()) for batch in batches
    )


def _update_shard_state(
    shard: tuple,
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
    *,
    advance: UpdateFunction,
    columns: list[str],
    output: list[str],
) -> Iterator[pd.DataFrame]:
    def to_frame(values: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame(values.reshape(-1, len(columns)), columns=columns)

    state_values = np.frombuffer(state.get[0] if state.exists else b"", np.int64)
    new_rows = np.concatenate(
        [chunk[[*columns, _ARRIVAL_COLUMN]].to_numpy(np.int64) for chunk in chunks]
    )
    watermark = state.getCurrentWatermarkMs()
    new_rows, max_arrival = to_frame(new_rows[:, :-1]), int(
        new_rows[:, -1].max(initial=watermark)
    )
    update = advance(to_frame(state_values), new_rows, watermark)
    emitted = [update.emit]
    if len(update.keep) and max(update.wake_after, watermark) < max_arrival:
        update = advance(
            to_frame(update.keep[columns].to_numpy(np.int64)), new_rows[:0], max_arrival
        )
        emitted.append(update.emit)
    if len(update.keep):
        state.update((update.keep[columns].to_numpy(np.int64).tobytes(),))
        state.setTimeoutTimestamp(max(int(update.wake_after), watermark, 1))
    elif state.exists:
        state.remove()
    yield from (rows[output].astype(np.int64) for rows in emitted if len(rows))
