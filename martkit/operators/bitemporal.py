"""Bitemporal history: when a value was valid, and when it was recorded as valid.

Valid time runs from ``valid_from`` to ``valid_to``, and transaction time from ``transaction_from``
to ``transaction_to``, which is null while the row is open. Both intervals are half-open.

A correction applies from an effective date onwards. It closes every open row that extends past that
date, and inserts a truncated copy of the one that started before it. Which row that is depends on
all earlier corrections, which no window frame can express. It is the nearest preceding row with an
earlier ``valid_from``, and each task finds these for a whole batch of sorted entries with numpy.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from martkit.functions.dates import timestamp_ntz_literal
from martkit.operators.changelog import ChangeLog
from martkit.operators.joins import union_all
from martkit.plans.lineage import materialise
from martkit.plans.skew import find_hot_keys

END_OF_TIME = date(9999, 12, 31)

# Sentinel greater than any date expressed as days since the epoch.
_INFINITE_DAY = 2**31
_PERIOD_COLUMNS = ("valid_from", "valid_to", "transaction_from", "transaction_to")

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bitemporal_apply(
    log: ChangeLog, effective_column: str, history: DataFrame | None = None
) -> DataFrame:
    """Apply each log entry from its ``effective_column`` date onwards and return the full history.

    If an existing ``history`` is given, only its open rows are modified. The log entries must then
    be later than everything it already contains.
    """
    entries = replace(log, values=[*log.values, effective_column]).last_entries(
        log.time
    )
    steps = entries.withColumns(
        {
            "_corrects": lit(True),
            "_holds": ~log.is_delete,
            "valid_from": col(effective_column),
            "valid_to": lit(END_OF_TIME),
            "transaction_from": col(log.time),
            "transaction_to": lit(None).cast(entries.schema[log.time].dataType),
        }
    )
    if history is None:
        return _replay_log(steps, log)
    open_rows = history.where("transaction_to IS NULL").withColumns(
        {
            "_corrects": lit(False),
            "_holds": lit(True),
            log.time: col("transaction_from"),
        }
    )
    closed_rows = history.where("transaction_to IS NOT NULL")
    return _replay_log(union_all([open_rows, steps]), log).unionByName(closed_rows)


def _replay_log(steps: DataFrame, log: ChangeLog) -> DataFrame:
    """Replay the steps for each key, splitting hot keys into slices by transaction time."""
    hot_keys = find_hot_keys(log.entries, log.keys, [log.time])
    steps = steps.select(
        "_corrects",
        "_holds",
        (hot_keys.is_hot if hot_keys else lit(False)).alias("_sliced"),
        *_PERIOD_COLUMNS,
        *log.keys,
        (hot_keys.slice_number if hot_keys else lit(0)).alias("_slice"),
        *log.values,
    )
    history = _replay_groups(
        steps, [*log.keys, "_slice"], ["transaction_from", "valid_from"]
    )
    if hot_keys:
        history = _merge_slices(materialise(history), log.keys)
    return history.where("_holds").select(*log.keys, *log.values, *_PERIOD_COLUMNS)


def _merge_slices(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay, per hot key, the rows that could not be resolved within a single slice.

    These are the rows still open at the end of a slice, and the corrections with an earlier
    effective date than all preceding ones in their slice. A slice has at most one of each per date.
    """
    is_unresolved = col("_sliced") & isnull("transaction_to")
    order_by = ["_slice", "_holds", "transaction_from", "valid_from"]
    return history.where(~is_unresolved).union(
        _replay_groups(history.where(is_unresolved), keys, order_by)
    )


def _replay_groups(
    steps: DataFrame, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Replay each group's steps, which are log entries or history rows.

    A step flagged ``_corrects`` supersedes earlier rows from its ``valid_from`` onwards. A step
    flagged ``_holds`` is itself a history row. An update sets both, a delete only ``_corrects``.
    """
    sorted_steps = steps.repartition(*group).sortWithinPartitions(*group, *order_by)
    replay = partial(_replay_batches, group=list(group))
    return sorted_steps.mapInArrow(replay, steps.schema.toNullable())


def _replay_batches(
    batches: Iterator[pa.RecordBatch], group: list[str]
) -> Iterator[pa.RecordBatch]:
    """Replay batches, carrying the last group's open rows (at most one per date) into the next."""
    carryover = []
    for batch in filter(len, batches):
        nullable_batch = pa.record_batch(batch.columns, names=batch.schema.names)
        steps = pa.Table.from_batches([*carryover, nullable_batch]).combine_chunks()
        group_ids = _assign_group_ids(steps.select(group))
        history, source_idx = _replay_steps(steps, group_ids)
        is_open = pc.and_(
            history["_holds"], history["transaction_to"].is_null()
        ).to_numpy()
        carryover_mask = is_open & (group_ids[source_idx] == group_ids[-1])
        carryover = history.filter(carryover_mask).to_batches()
        yield from history.filter(~carryover_mask).to_batches()
    yield from carryover


def _assign_group_ids(keys: pa.Table) -> np.ndarray:
    codes = [
        pc.dictionary_encode(key.chunk(0), "encode").indices for key in keys.columns
    ]
    return np.cumsum(np.diff(codes, prepend=-1).any(axis=0))


def _replay_steps(
    steps: pa.Table, group_ids: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return history rows and corrections for earlier slices, with each row's source step index."""
    is_correction = steps["_corrects"].to_numpy()
    is_history_row = steps["_holds"].to_numpy()
    start, end = (
        steps[name].to_numpy().astype(np.int64) for name in ("valid_from", "valid_to")
    )
    num_steps = len(steps)
    cutoffs = np.where(is_correction, start, _INFINITE_DAY)
    # Indices -1 and ``num_steps`` are sentinels for "no such step" and belong to no group.
    padded_group_ids = np.append(group_ids, 0)

    # A correction truncates the nearest preceding row with an earlier start, if they overlap.
    parent_idx = num_steps - 1 - _find_next_at_most(start[::-1], start[::-1] - 1)[::-1]
    truncates = (
        is_correction
        & (padded_group_ids[parent_idx] == group_ids)
        & is_history_row[parent_idx]
        & (start < end[parent_idx])
    )
    source_idx = np.concatenate([np.flatnonzero(is_history_row), parent_idx[truncates]])
    open_idx = np.concatenate(
        [np.flatnonzero(is_history_row), np.flatnonzero(truncates)]
    )
    sort_order = np.lexsort((open_idx, source_idx))
    source_idx = source_idx[sort_order]
    open_idx = open_idx[sort_order]
    valid_to = np.where(source_idx == open_idx, end[source_idx], start[open_idx])
    is_new = np.diff([source_idx, valid_to], prepend=-1).any(axis=0)
    source_idx = source_idx[is_new]
    open_idx = open_idx[is_new]
    valid_to = valid_to[is_new]

    # A row is closed by its truncated copy, or by a correction that supersedes it entirely.
    close_idx = _find_next_at_most(cutoffs, np.minimum(start, end - 1))[source_idx]
    close_idx[:-1] = np.where(np.diff(source_idx) == 0, open_idx[1:], close_idx[:-1])
    transaction_times = steps["transaction_from"]
    history_columns = {
        "_corrects": np.zeros(len(source_idx), bool),
        "valid_to": pa.array(valid_to.astype(np.int32), pa.date32()),
        "transaction_from": transaction_times.take(open_idx),
        "transaction_to": transaction_times.take(
            pa.array(
                close_idx, mask=padded_group_ids[close_idx] != group_ids[source_idx]
            )
        ),
    }
    # Corrections dated earlier than all preceding ones must be propagated to earlier slices.
    prior_cutoff_idx = (
        num_steps - 1 - _find_next_at_most(cutoffs[::-1], start[::-1])[::-1]
    )
    propagated_idx = np.flatnonzero(
        is_correction
        & steps["_sliced"].to_numpy()
        & (padded_group_ids[prior_cutoff_idx] != group_ids)
    )
    corrections = _replace_columns(
        steps.take(propagated_idx), {"_holds": np.zeros(len(propagated_idx), bool)}
    )
    rows = pa.concat_tables(
        [_replace_columns(steps.take(source_idx), history_columns), corrections]
    )
    return rows, np.concatenate([source_idx, propagated_idx])


def _replace_columns(table: pa.Table, columns: dict) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def _find_next_at_most(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each ``i``, find the next index with a value at most ``limits[i]``, else ``len(values)``.

    Runs all searches at once, using binary lifting over a sparse table of range minimums.
    """
    size = len(values)
    spans = [1 << level for level in range(size.bit_length())]
    sparse_table = [np.append(values, -_INFINITE_DAY)]
    for span in spans[:-1]:
        shifted_idx = np.minimum(np.arange(size + 1) + span, size)
        sparse_table.append(np.minimum(sparse_table[-1], sparse_table[-1][shifted_idx]))
    indices = np.arange(1, size + 1)
    for span, range_min in reversed(list(zip(spans, sparse_table, strict=True))):
        indices += span * (range_min[indices] > limits)
    return indices


def bitemporal_as_of(
    history: DataFrame, valid_at: date, known_at: datetime
) -> DataFrame:
    """Return the rows valid on ``valid_at`` as of the transaction time ``known_at``."""
    transaction_time = timestamp_ntz_literal(known_at)
    return history.where(
        (col("valid_from") <= valid_at)
        & (col("valid_to") > valid_at)
        & (col("transaction_from") <= transaction_time)
        & (isnull("transaction_to") | (col("transaction_to") > transaction_time))
    )
