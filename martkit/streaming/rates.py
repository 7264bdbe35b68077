"""Detect keys that exceed a rate limit within a sliding window.

The window slides with every event, so bursts that span midnight are detected too. Time is divided
into periods of the window's length, and a key gets one alert per period, for its first event over
the limit. With a limit of n, that event depends only on the period's first n + 1 events and the
previous period's last n. All other events are dropped before the shuffle, so neither shuffle size
nor state size grows with a key's event volume.

An additional event can only move an alert to an earlier event. Alerts are therefore written
immediately, and the one with the earliest event takes precedence.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    pmod,
    xxhash64,
)

from martkit.functions.columns import named, all_not_null
from martkit.functions.dates import MICROSECOND
from martkit.operators.dedup import keep_first
from martkit.operators.ranking import top_n_per_group
from martkit.plans.lineage import materialise
from martkit.sources.tables import Table
from martkit.streaming.event_time import LatenessPolicy, around
from martkit.streaming.keyed_state import (
    StateUpdate,
    get_or_init_shard_count,
    from_micros,
    apply_keyed_state,
    to_micros,
)
from martkit.streaming.running import StreamingFlow
from martkit.streaming.sinks import LAST_BATCH_COLUMN, for_each_batch
from martkit.streaming.sources import ReplayableStream

_GROUP_COLUMNS = ["key", "period_start"]
_SORT_COLUMNS = ["time", "id"]
_ROW_COLUMNS = [*_GROUP_COLUMNS, *_SORT_COLUMNS]
# Each period is sharded separately, so it needs only a few shards.
_MIN_SHARDS_PER_PERIOD = 2


@dataclass(frozen=True)
class RateLimit:
    """Allow at most ``limit`` events per ``key`` within any span shorter than ``window``.

    ``key`` and ``event_id`` name integer columns. Rows with the same ``event_id`` are duplicates,
    and ties on event time are broken by id. Events are ignored if their key, id or time is null, or
    if they are late under ``lateness``. Daily periods start at midnight, weekly periods on Monday.
    """

    key: str
    event_id: str
    lateness: LatenessPolicy
    limit: int
    window: timedelta

    def __post_init__(self) -> None:
        if self.limit < 1 or self.window <= timedelta(0):
            raise ValueError(
                "a rate needs a limit of at least 1 and a window of some length"
            )

    def breaches(self, events: DataFrame) -> DataFrame:
        """Return the alerts for stored events: key, ``period_start``, event id and event time."""
        return self._as_alerts(self._stored_breaches(self._stored_rows(events)))

    def watch(self, events: ReplayableStream, alert_log: Table) -> StreamingFlow:
        """Return a flow that appends alerts to ``alert_log``. Read them with ``alerts``.

        A period's state is evicted once no on-time event can affect it. If one still arrives in an
        out-of-order file, the alert for its key is recomputed from the stored events.
        """
        columns = self._columns()
        count_peak_rows = partial(self._rows_of_busiest_period, events)
        shard_count = get_or_init_shard_count(
            alert_log.spark, alert_log.root, count_peak_rows, _MIN_SHARDS_PER_PERIOD
        )
        shard = pmod(xxhash64(columns["key"]), lit(shard_count))
        results_df = apply_keyed_state(
            events.stream,
            self.advance,
            arrival_time=self.lateness.arrival_time,
            counts=self._counts(),
            shards={"shard": shard, "period_start": columns["period_start"]},
            columns=columns,
            output=[*_ROW_COLUMNS, "is_straggler"],
            condense=self.deciding_rows,
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            late_groups_df = batch_df.where("is_straggler = 1").select(*_GROUP_COLUMNS)
            breaches_df = batch_df.where("is_straggler = 0").select(*_ROW_COLUMNS)
            if late_groups_df.count():
                breaches_df = breaches_df.union(
                    self._recomputed(events.stored(), late_groups_df)
                )
            is_retry = batch_id <= alert_log.notes().get(LAST_BATCH_COLUMN, -1)
            if not is_retry and not (alert_log.exists() and batch_df.isEmpty()):
                alert_log.append(
                    self._as_alerts(breaches_df), **{LAST_BATCH_COLUMN: batch_id}
                )

        return for_each_batch(results_df, alert_log, write_batch)

    def alerts(self, alert_log: Table) -> DataFrame:
        """Return the earliest alert per key and period from the log written by ``watch``."""
        order_by = [self.lateness.event_time, self.event_id]
        return keep_first(alert_log.read(), [self.key, "period_start"], order_by)

    def advance(
        self, state_rows: pd.DataFrame, new_rows: pd.DataFrame, now: int
    ) -> StateUpdate:
        """Emit new or changed alerts for one period, and evict its state once it has expired."""
        rows = pd.concat([state_rows, new_rows], ignore_index=True)
        expires_at = (
            rows.period_start.iloc[0]
            + (self.window + self.lateness.allowed) // MICROSECOND
        )
        if expires_at < now:
            return StateUpdate(
                new_rows.drop_duplicates(_GROUP_COLUMNS).assign(is_straggler=1),
                rows[:0],
                now,
            )
        rows = self.deciding_rows(rows)
        alerts = self._first_over_limit(rows)
        already_emitted = alerts.id.isin(self._first_over_limit(state_rows).id)
        return StateUpdate(
            alerts[~already_emitted].assign(is_straggler=0), rows, expires_at
        )

    def deciding_rows(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Return the sorted, deduplicated rows that can affect the alert of each key and period."""
        rows = rows.drop_duplicates(_ROW_COLUMNS).sort_values(_ROW_COLUMNS)
        is_in_period = rows.time >= rows.period_start
        grouped = rows.groupby([*_GROUP_COLUMNS, is_in_period], sort=False)
        is_head = grouped.cumcount() <= self.limit
        is_tail = grouped.cumcount(False) < self.limit
        return rows[np.where(is_in_period, is_head, is_tail)]

    def _first_over_limit(self, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows[[*_GROUP_COLUMNS, "time"]].to_numpy()
        deltas = values[self.limit :] - values[: -self.limit]
        is_over_limit = ~deltas[:, :-1].any(axis=1) & (
            deltas[:, -1] < self.window // MICROSECOND
        )
        return rows.iloc[self.limit :][is_over_limit].drop_duplicates(_GROUP_COLUMNS)

    def _counts(self) -> Column:
        return all_not_null(self.key, self.event_id) & ~self.lateness.is_late()

    def _columns(self) -> dict[str, Column]:
        """Explode each event into its own period and the next, which its window overlaps."""
        event_micros = to_micros(self.lateness.event_time)
        window_micros = self.window // MICROSECOND
        period_start = event_micros - pmod(event_micros, lit(window_micros))
        return {
            "key": col(self.key).cast("bigint"),
            "period_start": explode(array(period_start, period_start + window_micros)),
            "time": event_micros,
            "id": col(self.event_id).cast("bigint"),
        }

    def _stored_rows(self, events: DataFrame) -> DataFrame:
        return events.where(self._counts()).select(*named(self._columns()))

    def _rows_of_busiest_period(self, events: ReplayableStream) -> int:
        period_counts_df = (
            self._stored_rows(events.stored()).groupBy("period_start").count()
        )
        return period_counts_df.agg(F.max("count")).first()[0] or 0

    def _stored_breaches(self, df: DataFrame) -> DataFrame:
        df = materialise(df.distinct())
        is_in_period = expr("time >= period_start")
        head_df = top_n_per_group(
            df.where(is_in_period), _GROUP_COLUMNS, _SORT_COLUMNS, self.limit + 1
        )
        tail_df = top_n_per_group(
            df.where(~is_in_period),
            _GROUP_COLUMNS,
            [*map(desc, _SORT_COLUMNS)],
            self.limit,
        )
        lagged_time = lag("time", self.limit).over(
            Window.partitionBy(*_GROUP_COLUMNS).orderBy(*_SORT_COLUMNS)
        )
        gaps_df = head_df.union(tail_df).withColumn("gap", col("time") - lagged_time)
        over_limit_df = gaps_df.where(col("gap") < self.window // MICROSECOND)
        return keep_first(over_limit_df, _GROUP_COLUMNS, _SORT_COLUMNS, _SORT_COLUMNS)

    def _recomputed(self, stored_df: DataFrame, groups_df: DataFrame) -> DataFrame:
        starts_df = groups_df.select(from_micros("period_start").alias("start"))
        nearby_df = around(
            stored_df, self.lateness.event_time, starts_df, "start", self.window
        )
        return self._stored_breaches(self._stored_rows(nearby_df)).join(
            groups_df, _GROUP_COLUMNS, "left_semi"
        )

    def _as_alerts(self, df: DataFrame) -> DataFrame:
        return df.select(
            "key", from_micros("period_start"), "id", from_micros("time")
        ).toDF(self.key, "period_start", self.event_id, self.lateness.event_time)
