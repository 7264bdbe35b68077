import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from martkit.jobs import streams
from martkit.operators.merge import KeyedTable
from martkit.streaming.keyed_state import MIN_SHARDS
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import (
    add_file,
    assert_job_matches_sql,
    assert_same_rows,
    state_rows,
    write_warehouse,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

FEED = "job_postings_feed"
EVENTS = "candidate_events"
START = datetime(2024, 1, 1)
MINUTE = timedelta(minutes=1)

ALL_JOBS = [getattr(streams, name) for name in streams.__all__ if name.startswith("s")]
# Jobs whose watermark or state depends on row arrival order.
ORDER_SENSITIVE_JOBS = [
    streams.stream_application_match,
    streams.stream_application_timeouts,
    streams.stream_daily_budget,
    streams.stream_exactly_once_load,
    streams.stream_funnel_state,
    streams.stream_last_hour_by_location,
    streams.stream_location_sessions,
    streams.stream_message_dedup,
    streams.stream_rate_alerts,
]


def make_feed_row(feed_id: int, event_minute: int, arrival_minute: int) -> dict:
    return {
        "feed_id": feed_id,
        "job_id": feed_id % 2,
        "job_location": "Ulm",
        "event_time": START + event_minute * MINUTE,
        "load_timestamp": START + arrival_minute * MINUTE,
    }


@pytest.mark.parametrize(
    ("jobs", "runs"),
    [(ALL_JOBS, [[0, 1], [2]]), (ORDER_SENSITIVE_JOBS, [[3, 2, 1], [0, 4]])],
    ids=["in order", "out of order"],
)
def test_incremental_runs_match_single_pass_result(spark, tmp_path, jobs, runs):
    tables = EdgeCaseDataGenerator(seed=2).tables()
    for event_id, time in enumerate(
        [datetime(1969, 7, 1), datetime(2030, 1, 1)], 10_000
    ):
        arrival = min(time, START)
        posting = {
            "job_id": 1,
            "salary_year_avg": 5,
            "event_time": time,
            "load_timestamp": arrival,
        }
        event = {
            "event_id": event_id,
            "candidate_id": 1,
            "job_id": 1,
            "event_type": "apply",
        }
        tables[FEED].append(posting)
        tables[EVENTS].append(event | {"event_timestamp": time, "received_at": arrival})
    by_arrival = sorted(tables[FEED], key=lambda row: row["load_timestamp"])
    tables[FEED] = [
        row | {"feed_id": feed_id} for feed_id, row in enumerate(by_arrival)
    ]
    full_dir = write_warehouse(tmp_path / "whole", **tables)
    incremental_dir = tmp_path / "growing"
    for name in ("company_dim", "job_change_log"):
        add_file(incremental_dir, name, tables[name])
    arrival_cols = {
        FEED: "load_timestamp",
        EVENTS: "received_at",
        "job_postings_raw": "extracted_at",
    }

    def write_batch(start: datetime, end: datetime) -> None:
        for name, time_col in arrival_cols.items():
            add_file(
                incremental_dir,
                name,
                [row for row in tables[name] if start <= row[time_col] < end],
            )

    def run_job(job):
        return job(spark, str(incremental_dir), str(tmp_path / "marts"), max_files=1)

    step = len(by_arrival) // sum(map(len, runs)) + 1
    bounds = [
        datetime.min,
        *(row["load_timestamp"] for row in by_arrival[step::step]),
        datetime.max,
    ]
    with ThreadPoolExecutor(8) as pool:
        for batch_ids in runs:
            for batch_id in batch_ids:
                write_batch(bounds[batch_id], bounds[batch_id + 1])
            results = list(pool.map(run_job, jobs))
    for job, result in zip(jobs, results, strict=True):
        assert_job_matches_sql(job, result, full_dir)
    assert len(ALL_JOBS) == 15


def test_backpressure_pauses_producers_when_backlog_exceeds_two_batches(
    spark, tmp_path, published
):
    for i in range(5):
        data_dir = add_file(tmp_path, FEED, [make_feed_row(i, i, i)])
    fact_df = streams.stream_exactly_once_load(spark, data_dir, max_files=2)
    assert_same_rows(fact_df.select("feed_id"), [(0,), (1,)])
    signals = [snapshot.first() for snapshot in published["ingest_control"]]
    assert signals == [(5, "PAUSE"), (3, "CONTINUE"), (1, "CONTINUE"), (0, "CONTINUE")]


def test_late_row_merges_two_sessions(spark, tmp_path, store):
    data_dir = add_file(
        tmp_path, FEED, [make_feed_row(0, 0, 0), make_feed_row(1, 600, 600)]
    )
    assert streams.stream_location_sessions(spark, data_dir, store.root).count() == 2
    add_file(tmp_path, FEED, [make_feed_row(2, 300, 9000)])
    merged_df = streams.stream_location_sessions(spark, data_dir, store.root)
    assert_same_rows(merged_df, [("Ulm", START, START + 960 * MINUTE, 3, None)])


def test_daily_window_emits_preliminary_totals_before_closing(
    spark, tmp_path, published
):
    add_file(tmp_path, FEED, [make_feed_row(0, 0, 0), make_feed_row(1, 1, 1)])
    data_dir = add_file(
        tmp_path, FEED, [make_feed_row(2, 2, 182), make_feed_row(3, 2, 183)]
    )
    final_df = streams.stream_daily_budget(spark, data_dir, max_files=1)
    assert [
        snapshot.first().posting_count for snapshot in published["daily_budget"]
    ] == [2, 3]
    assert_same_rows(final_df, [(date(2024, 1, 1), "Ulm", 3, None, 1, None)])


def test_late_view_advances_funnel_through_middle_application(spark, tmp_path, store):
    histories = {
        1: "apply view apply interview apply",
        2: "apply view save interview apply",
    }
    events = [
        {
            "event_id": 10 * candidate_id + step,
            "candidate_id": candidate_id,
            "job_id": 7,
            "event_type": event_type,
            "event_timestamp": START + step * MINUTE,
            "received_at": START + (20 if event_type == "view" else 10) * MINUTE,
        }
        for candidate_id, history in histories.items()
        for step, event_type in enumerate(history.split())
    ]
    later_timestamps = dict.fromkeys(
        ["event_timestamp", "received_at"], START + timedelta(days=8)
    )
    add_file(
        tmp_path, EVENTS, [event for event in events if event["event_type"] != "view"]
    )
    add_file(tmp_path, EVENTS, events)
    data_dir = add_file(
        tmp_path, EVENTS, [events[1] | later_timestamps | {"event_id": 99}]
    )
    episodes_df = streams.stream_funnel_state(spark, data_dir, store.root, max_files=1)
    stages_df = episodes_df.select("candidate_id", "event_count", "stage")
    assert_same_rows(stages_df, [(1, 5, 3), (2, 5, 2), (1, 1, 1)])
    assert not store.table("funnel_pairs_set_aside").exists()
    assert state_rows(spark, store.path("funnel_episodes")) == 1
    add_file(
        tmp_path, EVENTS, [{"event_id": 100, "received_at": START + timedelta(days=16)}]
    )
    assert streams.stream_funnel_state(spark, data_dir, store.root).count() == 3
    assert state_rows(spark, store.path("funnel_episodes")) == 0


def test_session_rows_written_per_batch_stay_bounded(spark, tmp_path, published):
    for week in range(4):
        minutes = [week * 7 * 24 * 60 + 480 * step for step in range(21)]
        data_dir = add_file(tmp_path, FEED, [make_feed_row(m, m, m) for m in minutes])
    assert streams.stream_location_sessions(spark, data_dir, max_files=1).count() == 84
    files = [set(snapshot.inputFiles()) for snapshot in published["location_sessions"]]
    rows_written = [
        spark.read.parquet(*(curr - prev)).count() for prev, curr in pairwise(files)
    ]
    assert rows_written[0] <= rows_written[1] == rows_written[2] < 2 * 21


def test_out_of_order_message_matches_subsequent_application(spark, tmp_path, store):
    def make_application(event_id: int, minute: int) -> dict:
        timestamps = dict.fromkeys(
            ["event_timestamp", "received_at"], START + minute * MINUTE
        )
        return {"event_id": event_id, "job_id": 1, "event_type": "apply", **timestamps}

    add_file(tmp_path, FEED, [make_feed_row(0, 5000, 5000)])
    arrivals = (EVENTS, make_application(1, 5000)), (FEED, make_feed_row(1, 0, 0))
    for table, row in (*arrivals, (EVENTS, make_application(2, 6000))):
        data_dir = add_file(tmp_path, table, [row])
        matches_df = streams.stream_application_match(spark, data_dir, store.root)
    assert_same_rows(matches_df.select("event_id", "feed_id"), [(1, 1), (2, 1)])


def test_deduplicates_in_state_then_against_log_after_eviction(
    spark, tmp_path, store, monkeypatch
):
    hours, attempted_ids = 60, []
    append_missing = KeyedTable.append_missing

    def record_and_append(table, rows, keys):
        attempted_ids.extend(row.feed_id for row in rows.collect())
        append_missing(table, rows, keys)

    monkeypatch.setattr(KeyedTable, "append_missing", record_and_append)
    add_file(tmp_path, FEED, [make_feed_row(0, 0, 0), make_feed_row(2, 0, 1)])
    add_file(
        tmp_path,
        FEED,
        [make_feed_row(4, 0, 23 * hours), make_feed_row(6, 1, 23 * hours)],
    )
    data_dir = add_file(tmp_path, FEED, [make_feed_row(8, 2, 50 * hours)])
    streams.stream_message_dedup(spark, data_dir, store.root, max_files=1)
    assert state_rows(spark, store.path("message_log")) == 1
    add_file(tmp_path, FEED, [make_feed_row(10, 0, 51 * hours)])
    log_df = streams.stream_message_dedup(spark, data_dir, store.root)
    assert attempted_ids == [0, 6, 8, 10]
    assert_same_rows(log_df.select("feed_id"), [(0,), (6,), (8,)])


def test_stale_change_does_not_overwrite_or_restore_rows(
    spark, tmp_path_factory, store
):
    input_dir = tmp_path_factory.mktemp("inbox")

    def apply_changes(filename: str, *changes: tuple[int, int, int, str]):
        messages = (
            {
                "change_id": change_id,
                "job_id": job_id,
                "operation_type": operation,
                "job_location": "",
            }
            | {"changed_at": f"2024-01-01T00:00:00.00000{micros}"}
            for change_id, job_id, micros, operation in changes
        )
        (input_dir / filename).write_text("\n".join(map(json.dumps, messages)))
        replica_df = streams.replicate_changes(spark, str(input_dir), store.root)
        return replica_df.select("job_id", "change_id", "job_location")

    assert_same_rows(
        apply_changes("a", (1, 1, 5, "UPDATE"), (2, 2, 5, "DELETE")), [(1, 1, "")]
    )
    # Deliberately corrupt the processed file so that reading it again would fail.
    (input_dir / "a").write_text("not JSON")
    next_batch = (
        (3, 1, 4, "UPDATE"),
        (4, 2, 4, "INSERT"),
        (5, 3, 1, "UPDATE"),
        (6, 3, 1, "UPDATE"),
    )
    assert_same_rows(apply_changes("b", *next_batch), [(1, 1, ""), (3, 6, "")])


def test_caught_up_consumer_does_not_reprocess_rows(spark, awkward_dir, store):
    def resume():
        return streams.consumer_lag(
            spark, awkward_dir, store.root, stopped_at=datetime(2020, 1, 1)
        )

    assert sum(row.resumed_rows for row in resume().collect()) == 400
    assert_same_rows(resume().select("offset_lag", "resumed_rows"), [(0, 0)] * 3)


def test_funnel_state_stays_small_for_backlog_with_large_sparse_ids(
    spark, tmp_path, store
):
    views = [
        {"event_id": i, "candidate_id": i * 10**12, "job_id": 7, "event_type": "view"}
        | dict.fromkeys(
            ["event_timestamp", "received_at"], START + timedelta(days=8 * i)
        )
        for i in range(40)
    ]
    recent = [
        views[-1] | {"event_id": -n, "candidate_id": n * 10**9} for n in range(1, 1500)
    ]
    data_dir = add_file(tmp_path, EVENTS, views + recent)
    assert streams.stream_funnel_state(spark, data_dir, store.root).count() == len(
        views + recent
    )
    state_df = spark.read.load(
        store.path("funnel_episodes/_checkpoint"), "statestore", batchId=0
    )
    num_shards, state_bytes = state_df.selectExpr(
        "count(*)", "sum(length(value.groupState.kept))"
    ).first()
    bytes_per_span = 9 * 8
    assert (
        num_shards <= MIN_SHARDS and state_bytes == (len(recent) + 1) * bytes_per_span
    )
