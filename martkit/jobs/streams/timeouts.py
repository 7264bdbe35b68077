"""Streaming timeout alerts for applications without an interview, and the pending backlog."""

from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from martkit.functions.columns import all_not_null
from martkit.functions.dates import MICROSECOND, interval_literal
from martkit.operators.asof import asof_join
from martkit.operators.merge import KeyedTable, partition_by_id_range, find_missing_rows
from martkit.plans.lineage import cached
from martkit.sources.tables import TableStore
from martkit.streaming.event_time import LatenessPolicy, around
from martkit.streaming.keyed_state import (
    StateUpdate,
    get_or_init_shard_count,
    from_micros,
    read_state_rows,
    apply_keyed_state,
    shard_by_id_pair,
    to_micros,
)
from martkit.streaming.running import StreamingFlow, run_available_now
from martkit.streaming.salting import SaltingConfig
from martkit.streaming.sinks import get_checkpoint_path, for_each_batch
from martkit.streaming.sources import FILES_PER_BATCH, ReplayableStream

LATENESS = LatenessPolicy("event_timestamp", "received_at", timedelta(days=1))

_CANDIDATE_JOB_KEY = ["candidate_id", "job_id"]
_EVENT_COLUMNS = ["event_id", *_CANDIDATE_JOB_KEY]
_STATE_COLUMNS = [*_EVENT_COLUMNS, "time", "is_interview"]


def wait_for_interviews(
    kept: pd.DataFrame, new: pd.DataFrame, now: int, *, patience: int, grace: int
) -> StateUpdate:
    """Evict applications that match an interview from state, and emit those that have timed out.

    An interview stays in state for as long as an earlier application may still arrive. A new event
    behind the watermark comes from a file read out of order, and is emitted with ``is_straggler``.
    """
    watermark = now - grace
    events = pd.concat([kept, new]).drop_duplicates("event_id").sort_values("time")
    applications = events[events.is_interview == 0]
    interviews = events[events.is_interview == 1]
    matches = pd.merge_asof(
        applications[[*_CANDIDATE_JOB_KEY, "time"]],
        interviews[[*_CANDIDATE_JOB_KEY, "time", "is_interview"]],
        on="time",
        by=_CANDIDATE_JOB_KEY,
        direction="forward",
        allow_exact_matches=False,
        tolerance=patience,
    )
    unmatched = applications[matches.is_interview.isna().to_numpy()]
    state = pd.concat([unmatched, interviews], ignore_index=True)
    expires_at = state.time + patience * (1 - state.is_interview)
    is_expired = expires_at < watermark
    alerts = state[is_expired & (state.is_interview == 0)].assign(is_straggler=0)
    out_of_order = (
        new[new.time < watermark].drop_duplicates("event_id").assign(is_straggler=1)
    )
    output = pd.concat([alerts, out_of_order])
    return StateUpdate(
        output, state[~is_expired], wake_after=expires_at[~is_expired].min() + grace
    )


def get_answered_applications(events: DataFrame, patience: timedelta) -> DataFrame:
    """Return the ``event_id`` of applications interviewed by the deadline, ignoring late events."""
    events = events.where(~LATENESS.is_late())
    deadline = (col("event_timestamp") + interval_literal(patience)).alias("deadline")
    applications = events.where("event_type = 'apply'").select(
        *_EVENT_COLUMNS, deadline
    )
    interviews = events.where("event_type = 'interview'").select(
        *_CANDIDATE_JOB_KEY, "event_timestamp"
    )
    latest_interviews = asof_join(
        applications,
        interviews,
        _CANDIDATE_JOB_KEY,
        "deadline",
        "event_timestamp",
        tolerance=patience - MICROSECOND,
        drop_copies=True,
    )
    return latest_interviews.where(all_not_null("event_timestamp")).select("event_id")


def emit_timeout_alerts(
    events: ReplayableStream,
    alerts: KeyedTable,
    withdrawn: KeyedTable,
    patience: timedelta,
) -> StreamingFlow:
    """Write an alert when an application times out without a matching interview.

    If files arrive out of order, an application and its interview may never be in state together.
    The stored events around each out-of-order event are then rechecked, and applications that do
    have an interview are recorded in ``withdrawn`` to retract their alerts.
    """
    is_interview = col("event_type") == "interview"
    is_application = col("event_type") == "apply"
    is_eligible = (
        (is_application | is_interview)
        & all_not_null(*_CANDIDATE_JOB_KEY)
        & ~LATENESS.is_late()
    )
    stored_events = events.stored()
    num_shards = get_or_init_shard_count(
        stored_events.sparkSession, alerts.root, stored_events.where(is_eligible).count
    )
    salting = SaltingConfig.declared(
        alerts.root, stored_events.where(is_application), _CANDIDATE_JOB_KEY
    )
    application_salt = array(salting.one_salt("event_id"))
    salts = when(is_interview, salting.all_salts()).otherwise(application_salt)
    durations = {
        "patience": patience // MICROSECOND,
        "grace": LATENESS.allowed // MICROSECOND,
    }
    state_exprs = [
        *_EVENT_COLUMNS,
        to_micros("event_timestamp"),
        is_interview.cast("bigint"),
    ]
    output_stream = apply_keyed_state(
        events.stream,
        partial(wait_for_interviews, **durations),
        arrival_time="received_at",
        counts=is_eligible,
        shards={
            "shard": shard_by_id_pair(*_CANDIDATE_JOB_KEY, num_shards),
            "salt": explode(salts),
        },
        columns=dict(zip(_STATE_COLUMNS, state_exprs, strict=True)),
        output=[*_EVENT_COLUMNS, "time", "is_straggler"],
    ).withColumn("time", from_micros("time"))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        out_of_order = batch_df.where("is_straggler = 1")
        if out_of_order.count():
            nearby_events = around(
                events.stored(), "event_timestamp", out_of_order, "time", patience
            )
            with cached(
                nearby_events.join(out_of_order, _CANDIDATE_JOB_KEY, "left_semi")
            ) as related_events:
                withdrawn.append_missing(
                    get_answered_applications(related_events, patience), ["event_id"]
                )
        timed_out = _with_deadline(batch_df.where("is_straggler = 0"), patience)
        alerts.append_missing(timed_out, ["event_id"])

    return for_each_batch(output_stream, alerts, write_batch)


def _with_deadline(applications: DataFrame, patience: timedelta) -> DataFrame:
    time_columns = {
        "applied_at": col("time"),
        "deadline": col("time") + interval_literal(patience),
    }
    return applications.withColumns(time_columns).select(*_EVENT_COLUMNS, *time_columns)


def write_late_events(events: DataFrame, table: KeyedTable) -> StreamingFlow:
    """Append events that exceed the allowed lateness to ``table``, skipping duplicates."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.append_missing(batch_df.distinct(), ["event_id"])

    return for_each_batch(LATENESS.late(events), table, write_batch)


class InterviewTimeoutMonitor:
    """Tracks pending and timed-out applications in ``store``, with ``patience`` as the timeout."""

    def __init__(self, store: TableStore, patience: timedelta) -> None:
        self._spark = store.spark
        self._patience = patience
        self._alerts, self._withdrawn, self._late = (
            KeyedTable(store, name, partition_by_id_range("event_id"))
            for name in (
                "application_alerts",
                "withdrawn_alerts",
                "late_candidate_events",
            )
        )

    def catch_up(self, events: ReplayableStream) -> None:
        """Process the events that have arrived since the last call, and fire expired timers."""
        alert_flow = emit_timeout_alerts(
            events, self._alerts, self._withdrawn, self._patience
        )
        run_available_now(
            self._spark, [alert_flow, write_late_events(events.stream, self._late)]
        )

    def alerts(self) -> DataFrame:
        """Return the applications that have timed out, excluding withdrawn alerts."""
        return self._unless_withdrawn(self._alerts.read())

    def waiting(self) -> DataFrame:
        """Return the pending applications from the state store, without scanning the events."""
        state_rows = read_state_rows(
            self._spark, get_checkpoint_path(self._alerts.root), _STATE_COLUMNS
        )
        applications = state_rows.where("is_interview = 0").withColumn(
            "time", from_micros("time")
        )
        return self._unless_withdrawn(_with_deadline(applications, self._patience))

    def _unless_withdrawn(self, applications: DataFrame) -> DataFrame:
        if not self._withdrawn.exists():
            return applications
        return find_missing_rows(applications, self._withdrawn.read(), ["event_id"])


def stream_application_timeouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = 7,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert for each application that is not followed by an interview within ``days``.

    The allowed lateness is one day; later events go to a side table. An alert fires once the
    watermark (the latest arrival time of any event, minus that day) passes the deadline. Pending
    applications stay in state for the next run.
    """
    monitor = InterviewTimeoutMonitor(TableStore(spark, out_dir), timedelta(days=days))
    monitor.catch_up(
        ReplayableStream.of_table(spark, data_dir, "candidate_events", max_files)
    )
    return monitor.alerts()


def stream_waiting_applications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: int = 7,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish the recruiters' backlog: applications with neither an interview nor an alert yet.

    Uses the same rules and schema as ``stream_application_timeouts``. The backlog is read from the
    state store, so the cost scales with its size rather than with the event history. The job has
    its own checkpoint, so the two jobs can run independently or concurrently.
    """
    store = TableStore(spark, TableStore(spark, out_dir).path("interview_backlog"))
    monitor = InterviewTimeoutMonitor(store, timedelta(days=days))
    monitor.catch_up(
        ReplayableStream.of_table(spark, data_dir, "candidate_events", max_files)
    )
    return store.table("waiting_applications").overwrite(monitor.waiting())
