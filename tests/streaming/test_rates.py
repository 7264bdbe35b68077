import random
from datetime import datetime, timedelta
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from martkit.jobs.streams import stream_rate_alerts
from martkit.jobs.streams.timeouts import LATENESS
from martkit.sources.tables import Table
from martkit.sources.warehouse import read_table
from martkit.streaming.keyed_state import read_state_rows
from martkit.streaming.rates import RateLimit
from martkit.streaming.sinks import get_checkpoint_path
from tests.support import add_file, assert_same_rows, get_physical_plan, state_rows

pytestmark = pytest.mark.usefixtures("few_partitions")

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)
DAY = 24 * HOUR
COLUMNS = ["key", "period_start", "time", "id"]


def event(event_id, candidate_id, offset, delay=timedelta(0)):
    return {
        "event_id": event_id,
        "candidate_id": candidate_id,
        "event_type": "view",
        "event_timestamp": START + offset,
        "received_at": START + offset + delay,
    }


def make_random_events():
    """Return events with timestamp ties, duplicates, late arrivals, null keys and one hot key."""
    rng = random.Random(4)
    candidate_ids = [1, 1, 1, 1, 2, -3, 2**62, None]
    delays = [0 * HOUR, 0 * HOUR, -HOUR, 5 * HOUR, DAY, DAY + TICK]
    events = [
        event(
            n,
            rng.choice(candidate_ids),
            6 * HOUR * rng.randrange(48),
            rng.choice(delays),
        )
        for n in range(200)
    ]
    pre_epoch_events = [event(n, 5, -50_000 * DAY) for n in range(200, 205)]
    null_time_event = event(205, 1, DAY) | {"event_timestamp": None}
    return sorted(
        [*events, *events[:30], *pre_epoch_events, null_time_event],
        key=lambda row: row["received_at"],
    )


def find_first_limit_violations(events, limit, window, get_period):
    """Return the first sliding-window limit violation per key and period.

    Uses brute force over ``events``, which must be distinct (time, id, key) tuples.
    """
    alerts = {}
    for time, event_id, key in sorted(events):
        key_events = [
            row[:2] for row in events if row[2] == key and row[0] > time - window
        ]
        if sum(row <= (time, event_id) for row in key_events) > limit:
            alerts.setdefault((key, get_period(time)), (event_id, time))
    return [(*group, *violation) for group, violation in alerts.items()]


def expected_daily_alerts(events, limit):
    valid_events = {
        (row["event_timestamp"], row["event_id"], row["candidate_id"])
        for row in events
        if None not in row.values()
        and row["received_at"] <= row["event_timestamp"] + DAY
    }
    return find_first_limit_violations(
        valid_events, limit, DAY, lambda time: time - (time - START) % DAY
    )


@pytest.mark.parametrize("seed", range(10))
def test_state_updates_match_brute_force_for_any_order_and_batching(seed):
    rng, limit = random.Random(seed), 1 + seed % 4
    rate_limit = RateLimit("key", "id", LATENESS, limit, 20 * TICK)
    events = {
        (rng.randrange(-20, 20), event_id, rng.randrange(8)) for event_id in range(50)
    }
    arrivals = rng.sample(
        [(key, 0, time, n) for time, n, key in sorted(events)] * 2, 100
    )
    state_pdf = pd.DataFrame([], columns=COLUMNS, dtype="int64")
    alerts = {}
    for start, stop in pairwise([0, *sorted(rng.sample(range(1, 100), 6)), 100]):
        batch_pdf = rate_limit.deciding_rows(
            pd.DataFrame(arrivals[start:stop], columns=COLUMNS)
        )
        update = rate_limit.advance(state_pdf, batch_pdf, now=0)
        for key, _, time, event_id in update.emit[COLUMNS].to_numpy().tolist():
            assert key not in alerts or (time, event_id) < alerts[key]
            alerts[key] = time, event_id
        state_pdf = update.keep
        assert state_pdf.key.value_counts().max() <= 2 * limit + 1

    expected = find_first_limit_violations(events, limit, 20, lambda time: time // 20)
    assert alerts == {
        key: (time, event_id) for key, period, event_id, time in expected if period == 0
    }


def test_batch_alerts_match_brute_force(spark, tmp_path):
    data_dir = add_file(tmp_path, "candidate_events", make_random_events())
    events_df = read_table(spark, data_dir, "candidate_events")
    alerts_df = RateLimit("candidate_id", "event_id", LATENESS, 2, DAY).breaches(
        events_df
    )
    assert_same_rows(alerts_df, expected_daily_alerts(make_random_events(), 2))
    assert "WindowGroupLimit" in get_physical_plan(alerts_df)


def test_alerts_are_unaffected_by_out_of_order_files_and_restart(
    spark, tmp_path, store
):
    events = make_random_events()
    for files in ([events[0:120:2], events[120::2]], [events[1::2]]):
        for rows in files:
            data_dir = add_file(tmp_path, "candidate_events", rows)
        alerts_df = stream_rate_alerts(
            spark, data_dir, store.root, max_events=2, max_files=1
        )
    assert_same_rows(alerts_df, expected_daily_alerts(events, 2))


def test_burst_across_midnight_alerts_immediately_and_state_expires(
    spark, tmp_path, store
):
    def run_stream(*events):
        data_dir = add_file(tmp_path, "candidate_events", events)
        return stream_rate_alerts(spark, data_dir, store.root, max_events=2)

    def expected_alert(event_id):
        return [(1, START + DAY, event_id, burst[event_id]["event_timestamp"])]

    burst = [event(n, 1, 26 * HOUR + n * TICK) for n in range(30_000)]
    assert_same_rows(run_stream(event(-1, 1, 23 * HOUR), *burst), expected_alert(1))
    state_df = read_state_rows(
        spark, get_checkpoint_path(store.path("rate_alerts")), COLUMNS
    )
    assert_same_rows(state_df.select("id"), zip([-1, -1, 0, 1, 2, 29_998, 29_999]))

    delayed_event = event(-2, 1, 22 * HOUR, DAY)
    late_event = event(-3, 1, 21 * HOUR, 4 * DAY)
    assert_same_rows(run_stream(delayed_event, late_event), expected_alert(0))
    assert state_rows(spark, store.path("rate_alerts")) == 0
    assert_same_rows(
        spark.read.parquet(store.path("late_rate_events")).select("event_id"), [(-3,)]
    )


def test_large_sparse_keys_share_state_shards_per_period(spark, tmp_path, store):
    events = [event(n, n // 2 * 10**12, HOUR) for n in range(200)]
    data_dir = add_file(tmp_path, "candidate_events", events)
    alerts_df = stream_rate_alerts(spark, data_dir, store.root, max_events=1)
    assert_same_rows(alerts_df.select("event_id"), zip(range(1, 200, 2)))
    assert state_rows(spark, store.path("rate_alerts")) == 4


def test_retry_after_post_write_failure_does_not_duplicate_alerts(
    spark, tmp_path, store, monkeypatch
):
    data_dir = add_file(
        tmp_path, "candidate_events", [event(n, 1, HOUR) for n in range(11)]
    )
    original_publish = Table.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("lost after the write")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost after"
    ):
        patch.setattr(Table, "publish", publish_then_fail)
        stream_rate_alerts(spark, data_dir, store.root)
    stream_rate_alerts(spark, data_dir, store.root)
    assert_same_rows(store.table("rate_alerts").read(), [(1, START, 10, START + HOUR)])


@pytest.mark.parametrize(("limit", "window"), [(0, DAY), (1, 0 * DAY)])
def test_rate_limit_rejects_zero_limit_or_window(limit, window):
    with pytest.raises(ValueError, match="limit"):
        RateLimit("candidate_id", "event_id", LATENESS, limit, window)
