from datetime import date, datetime

import pytest
from pyspark.sql.functions import unix_micros

from martkit.functions import dates
from martkit.session import session_settings
from tests.support import evaluate


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_round_trip_in_any_session_time_zone(spark, zone):
    # In New York, the first value falls in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 11, 5, 1, 30, 0, 1),
        datetime(1900, 1, 1),
    ]
    epoch_micros = [
        (ts - datetime(1970, 1, 1)) // dates.MICROSECOND for ts in timestamps
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamp_col = dates.ntz_to_timestamp("x")
        assert (
            evaluate(spark, unix_micros(timestamp_col), timestamps, "timestamp_ntz")
            == epoch_micros
        )
        assert (
            evaluate(
                spark,
                dates.timestamp_to_ntz(timestamp_col),
                timestamps,
                "timestamp_ntz",
            )
            == timestamps
        )


def test_day_start_accounts_for_daylight_saving(spark):
    day_start = dates.day_start_in_utc("x", "America/New_York")
    actual = evaluate(spark, day_start, [date(2024, 3, 10), date(2024, 3, 11)], "date")
    assert actual == [datetime(2024, 3, 10, 5), datetime(2024, 3, 11, 4)]


def test_seconds_between_truncates_toward_zero(spark):
    elapsed = dates.seconds_between(
        dates.timestamp_ntz_literal(datetime(2024, 1, 1, 0, 0, 2)), "x"
    )
    timestamps = [
        datetime(2024, 1, 1, 0, 0, 0, 1),
        datetime(2024, 1, 1, 0, 0, 3, 999_999),
    ]
    assert evaluate(spark, elapsed, timestamps, "timestamp_ntz") == [-1, 1]


def test_add_months_clamps_to_month_end():
    assert dates.add_months(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert dates.add_months(date(2023, 12, 1), 1) == date(2024, 1, 1)
