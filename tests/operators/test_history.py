import random
from datetime import date, datetime, timedelta

import pytest

from martkit.operators.bitemporal import END_OF_TIME, bitemporal_apply, bitemporal_as_of
from martkit.operators.changelog import ChangeLog
from martkit.operators.history import to_open_versions, scd2_apply, scd2_build
from martkit.plans.lineage import materialise
from martkit.session import session_settings
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows

SCHEMA = """key int, changed_at timestamp_ntz, change_id int, operation_type string,
    effective date, pay bigint"""
START = datetime(2024, 3, 1)


def create_change_log(spark, entries) -> ChangeLog:
    return ChangeLog(create_literal_df(spark, entries, SCHEMA), ["key"], ["pay"])


@pytest.fixture
def entries():
    choice = random.Random(11).choice
    effective_dates = [
        END_OF_TIME,
        *(date(2024, 1, 1) + timedelta(days=n) for n in range(15)),
    ]
    return [
        (
            choice([0] * 20 + list(range(1, 20))),
            START + timedelta(hours=choice(range(200))),
            change_id,
            choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
            choice(effective_dates),
            choice([None, 1, 2**62 + 1]),
        )
        for change_id in range(300)
    ]


def get_latest_per_timestamp(entries):
    return {entry[:2]: entry for entry in sorted(entries)}.values()


def replay_bitemporal_history(entries):
    history = []
    for key, changed_at, _, operation, effective_date, pay in get_latest_per_timestamp(
        entries
    ):
        for row in [
            r for r in history if r[0] == key and r[5] is None and r[3] > effective_date
        ]:
            row[5] = changed_at
            if row[2] < effective_date:
                history.append([key, row[1], row[2], effective_date, changed_at, None])
        if operation != "DELETE":
            history.append([key, pay, effective_date, END_OF_TIME, changed_at, None])
    return history


def test_bitemporal_history_matches_sequential_replay(spark, entries, any_skew):
    history_df = bitemporal_apply(create_change_log(spark, entries * 2), "effective")
    assert_same_rows(history_df, replay_bitemporal_history(entries))


def test_bitemporal_state_is_preserved_across_arrow_batches(spark, entries, any_skew):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        history_df = bitemporal_apply(create_change_log(spark, entries), "effective")
        assert_same_rows(history_df, replay_bitemporal_history(entries))


def test_incremental_bitemporal_update_matches_full_rebuild(spark, entries, any_skew):
    change_log = create_change_log(spark, entries)
    cutoff = START + timedelta(hours=100)
    existing_df = materialise(bitemporal_apply(change_log.until(cutoff), "effective"))
    updated_df = bitemporal_apply(change_log.after(cutoff), "effective", existing_df)
    assert_same_rows(updated_df, replay_bitemporal_history(entries))


def test_correction_does_not_change_earlier_as_of_results(spark):
    corrected_at = datetime(2024, 3, 20)
    entries = [
        (1, START, 1, "INSERT", date(2024, 3, 1), 95_000),
        (1, corrected_at, 2, "UPDATE", date(2024, 3, 10), 105_000),
    ]
    history_df = materialise(
        bitemporal_apply(create_change_log(spark, entries), "effective")
    )

    def get_pay_as_of(day: int, known_at: datetime) -> list[int]:
        snapshot_df = bitemporal_as_of(history_df, date(2024, 3, day), known_at)
        return [row.pay for row in snapshot_df.collect()]

    assert get_pay_as_of(15, datetime(2024, 3, 15)) == [95_000]
    assert get_pay_as_of(10, corrected_at) == [105_000]
    assert get_pay_as_of(9, corrected_at) == [95_000]


def test_scd2_build_matches_sequential_replay(spark, entries, any_skew):
    versions = []
    for key, changed_at, _, operation, _, pay in get_latest_per_timestamp(entries):
        key_versions = [version for version in versions if version[0] == key]
        if key_versions and key_versions[-1][5]:
            if operation != "DELETE" and key_versions[-1][2] == pay:
                continue
            key_versions[-1][4:] = changed_at, False
        if operation != "DELETE":
            versions.append([key, len(key_versions) + 1, pay, changed_at, None, True])
    assert_same_rows(scd2_build(create_change_log(spark, entries * 2)), versions)


@pytest.mark.parametrize(("compare", "versions"), [(None, 6), (["name"], 5)])
def test_scd2_apply_is_idempotent(spark, compare, versions):
    schema = "key int, name string, updated int"
    initial_df = create_literal_df(
        spark, [(1, "a", 1), (2, None, 1), (3, "c", 5)], schema
    )
    snapshot_df = create_literal_df(
        spark, [(1, "b", 2), (2, None, 2), (3, "stale", 5), (4, "d", 2)], schema
    )
    history_df = scd2_apply(
        to_open_versions(initial_df, "updated"),
        snapshot_df,
        ["key"],
        "updated",
        compare,
    )
    assert history_df.count() == versions
    assert_same_rows(
        scd2_apply(history_df, snapshot_df, ["key"], "updated", compare), history_df
    )
