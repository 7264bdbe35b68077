"""Stateful tracking of the view, application and interview funnel per candidate and job.

An interval summarises consecutive events for one candidate-job pair, from a single event up to a
whole episode (session). The state holds one interval for the finalised part of each open episode,
plus the individual events of the last few hours, since a late event may still fall between them.
"""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from martkit.functions.columns import first_matching_label, all_not_null
from martkit.functions.dates import MICROSECOND, interval_literal
from martkit.operators.joins import lookup_join
from martkit.operators.merge import (
    IS_DELETE_COLUMN,
    KeyedTable,
    append_missing,
    apply_changes,
    partition_by_period,
    find_missing_rows,
)
from martkit.operators.ordered import OrderedGroups, last_known, lag
from martkit.plans.lineage import materialise
from martkit.sources.tables import TableStore, Table
from martkit.streaming.event_time import LatenessPolicy
from martkit.streaming.keyed_state import (
    StateUpdate,
    get_or_init_shard_count,
    from_micros,
    apply_keyed_state,
    shard_by_id_pair,
    to_micros,
)
from martkit.streaming.running import StreamingFlow, run_available_now
from martkit.streaming.salting import SaltingConfig
from martkit.streaming.sinks import for_each_batch
from martkit.streaming.sources import FILES_PER_BATCH, ReplayableStream

EPISODE_GAP = timedelta(days=7)
LATENESS = LatenessPolicy("event_timestamp", "received_at", timedelta(hours=3))

_CANDIDATE_JOB_KEY = ["candidate_id", "job_id"]
_EPISODE_KEY = [*_CANDIDATE_JOB_KEY, "episode_start"]
_EPISODE_COLUMNS = [*_EPISODE_KEY, "episode_end", "event_count", "stage"]
# Timestamp for a funnel step that is missing from an interval; negated for the last interview.
_MAX_TIME_SENTINEL = 2**62


def follow_episodes(
    kept: pd.DataFrame, new: pd.DataFrame, now: int, *, gap: int, delay: int
) -> StateUpdate:
    """Apply new events to the open episodes, emit the changes and evict expired episodes.

    An event older than ``now - delay`` comes from a file that was read out of order. Its episode
    may already have been evicted, so it is emitted with ``is_straggler`` set instead.
    """
    watermark = now - delay
    is_behind_watermark = new.episode_end < watermark
    intervals = pd.concat([kept, new[~is_behind_watermark]]).drop_duplicates("event_id")
    old_episodes = _merge_intervals(kept, gap)
    new_episodes = _merge_intervals(intervals, gap)
    changes = pd.concat(
        [old_episodes.assign(is_removal=1), new_episodes.assign(is_removal=0)]
    )
    changes = changes.drop_duplicates(_EPISODE_COLUMNS, keep=False).assign(
        is_straggler=0
    )
    out_of_order = _merge_intervals(new[is_behind_watermark], gap).assign(
        is_removal=0, is_straggler=1
    )

    compacted = _merge_intervals(intervals[intervals.episode_end < watermark], gap)[
        intervals.columns
    ]
    next_state = pd.concat([compacted, intervals[intervals.episode_end >= watermark]])
    next_state = next_state[next_state.episode_end + gap >= watermark]
    return StateUpdate(
        pd.concat([changes, out_of_order]),
        next_state,
        next_state.episode_end.min() + gap + delay,
    )


def _merge_intervals(intervals: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Merge intervals at most ``gap`` apart per candidate-job pair and add the funnel ``stage``."""
    intervals = intervals.sort_values(_EPISODE_KEY)
    arrays = {name: intervals[name].to_numpy() for name in intervals.columns}
    exceeds_gap = np.ones(len(intervals), bool)
    exceeds_gap[1:] = arrays["episode_start"][1:] - arrays["episode_end"][:-1] > gap
    start_indices = np.flatnonzero(
        exceeds_gap | ~intervals.duplicated(_CANDIDATE_JOB_KEY).to_numpy()
    )
    viewed = np.minimum.reduceat(arrays["viewed"], start_indices)
    is_after_view = arrays["applied"] > np.repeat(
        viewed, np.diff(start_indices, append=len(intervals))
    )
    applied = np.minimum.reduceat(
        np.where(is_after_view, arrays["applied"], _MAX_TIME_SENTINEL), start_indices
    )
    interviewed = np.maximum.reduceat(arrays["interviewed"], start_indices)
    return intervals.iloc[start_indices].assign(
        episode_end=np.maximum.reduceat(arrays["episode_end"], start_indices),
        event_count=np.add.reduceat(arrays["event_count"], start_indices),
        viewed=viewed,
        applied=applied,
        interviewed=interviewed,
        stage=np.sum(
            [
                viewed < _MAX_TIME_SENTINEL,
                applied < _MAX_TIME_SENTINEL,
                applied < interviewed,
            ],
            axis=0,
        ),
    )


def _counts() -> Column:
    return all_not_null(*_CANDIDATE_JOB_KEY) & ~LATENESS.is_late()


def _timestamp_if_event_type(event_type: str) -> Column:
    return when(col("event_type") == event_type, col("event_timestamp"))


def track_episodes(
    events: DataFrame,
    episodes_table: KeyedTable,
    fallback_keys_table: Table,
    is_tracked: Column,
    num_shards: int,
) -> StreamingFlow:
    """Update ``episodes_table`` from the tracked events and record keys with out-of-order events."""
    event_micros = to_micros("event_timestamp")
    durations = {"gap": EPISODE_GAP, "delay": LATENESS.watermark_delay}
    changes = apply_keyed_state(
        events,
        partial(
            follow_episodes,
            **{name: duration // MICROSECOND for name, duration in durations.items()},
        ),
        arrival_time="received_at",
        counts=_counts() & is_tracked,
        shards={"shard": shard_by_id_pair(*_CANDIDATE_JOB_KEY, num_shards)},
        columns={
            **{name: name for name in (*_CANDIDATE_JOB_KEY, "event_id")},
            "episode_start": event_micros,
            "episode_end": event_micros,
            "event_count": lit(1),
            "viewed": coalesce(
                to_micros(_timestamp_if_event_type("view")), lit(_MAX_TIME_SENTINEL)
            ),
            "applied": coalesce(
                to_micros(_timestamp_if_event_type("apply")), lit(_MAX_TIME_SENTINEL)
            ),
            "interviewed": coalesce(
                to_micros(_timestamp_if_event_type("interview")),
                lit(-_MAX_TIME_SENTINEL),
            ),
        },
        output=[*_EPISODE_COLUMNS, IS_DELETE_COLUMN, "is_straggler"],
    ).withColumns(
        {
            **{name: from_micros(name) for name in ("episode_start", "episode_end")},
            "stage": col("stage").cast("int"),
            **{name: col(name) == 1 for name in (IS_DELETE_COLUMN, "is_straggler")},
        }
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        episode_changes = batch.where("NOT is_straggler").drop("is_straggler")
        episodes_table.merge(episode_changes, partial(apply_changes, keys=_EPISODE_KEY))
        out_of_order = batch.where("is_straggler")
        if not out_of_order.isEmpty():
            append_missing(
                fallback_keys_table,
                out_of_order.select(*_CANDIDATE_JOB_KEY).distinct(),
                _CANDIDATE_JOB_KEY,
            )

    return for_each_batch(changes, episodes_table, write_batch)


def compute_batch_episodes(events: DataFrame) -> DataFrame:
    """Compute the same episodes in batch from stored events, scaling to any number per key."""
    events = materialise(events.where(_counts()).distinct())
    # Views sort last on timestamp ties, so a view never counts as preceding a simultaneous event.
    groups = OrderedGroups.of(
        events, _CANDIDATE_JOB_KEY, ["event_timestamp", "event_type", "event_id"]
    )
    event_time = col("event_timestamp")
    annotated = groups.scan(
        events,
        before=lag(event_time),
        viewed=last_known(_timestamp_if_event_type("view")),
    )
    is_episode_start = isnull("before") | (
        event_time > col("before") + interval_literal(EPISODE_GAP)
    )
    applied = F.min(
        when(expr("viewed >= episode_start"), _timestamp_if_event_type("apply"))
    )
    stage_conditions = {
        3: applied < F.max(_timestamp_if_event_type("interview")),
        2: isnotnull(applied),
        1: count(_timestamp_if_event_type("view")) > 0,
    }
    return (
        groups.scan(
            annotated, episode_start=last_known(when(is_episode_start, event_time))
        )
        .groupBy(*_EPISODE_KEY)
        .agg(F.max(event_time), count("*"), first_matching_label(stage_conditions, 0))
        .toDF(*_EPISODE_COLUMNS)
    )


def stream_funnel_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track candidates from view to application to interview, until a week of inactivity.

    Two kinds of candidate-job keys fall back to batch recomputation from the stored events at the
    end of each run: hot keys detected on the first run, and keys that have had out-of-order events
    behind the watermark.
    """
    store = TableStore(spark, out_dir)
    events = ReplayableStream.of_table(spark, data_dir, "candidate_events", max_files)
    episodes_table = KeyedTable(
        store, "funnel_episodes", partition_by_period("episode_start")
    )
    fallback_keys_table = store.table("funnel_pairs_set_aside")
    valid_events = events.stored().where(_counts())
    num_shards = get_or_init_shard_count(spark, episodes_table.root, valid_events.count)
    salting = SaltingConfig.declared(
        episodes_table.root, valid_events, _CANDIDATE_JOB_KEY
    )
    if salting.hot:
        fallback_keys_table.create_if_missing(
            valid_events.where(salting.is_hot()).select(*_CANDIDATE_JOB_KEY).distinct()
        )
    run_available_now(
        spark,
        [
            track_episodes(
                events.stream,
                episodes_table,
                fallback_keys_table,
                ~salting.is_hot(),
                num_shards,
            )
        ],
    )
    if not fallback_keys_table.exists():
        return episodes_table.read()
    fallback_keys = fallback_keys_table.read()
    fallback_events = lookup_join(
        events.stored(),
        fallback_keys,
        _CANDIDATE_JOB_KEY,
        "left_semi",
        spread_by="event_id",
    )
    recomputed = store.table("funnel_episodes_set_aside").overwrite(
        compute_batch_episodes(fallback_events)
    )
    return find_missing_rows(
        episodes_table.read(), fallback_keys, _CANDIDATE_JOB_KEY
    ).unionByName(recomputed)
