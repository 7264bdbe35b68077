"""Helpers for dates and UTC TIMESTAMP_NTZ values, independent of the session time zone."""

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
)

from martkit.functions.columns import ColumnOrName, to_column

_EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def add_months(day: date, months: int) -> date:
    """Add calendar months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return expr(f"INTERVAL {format_duration(duration)}")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def month_start(value: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(value), "month")


def calendar_month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (to_column(end) - to_column(start)).cast("bigint")


def day_start_in_utc(day: ColumnOrName, time_zone: str) -> Column:
    """Return the UTC timestamp at which ``day`` starts in ``time_zone``."""
    return convert_timezone(
        lit(time_zone), lit("UTC"), to_column(day).cast("timestamp_ntz")
    )


def ntz_to_timestamp(value: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the TIMESTAMP type that watermarks require."""
    return timestamp_seconds(
        (to_column(value) - timestamp_ntz_literal(_EPOCH)).cast("decimal(18,6)")
    )


def timestamp_to_ntz(value: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ; the inverse of ``ntz_to_timestamp``."""
    return timestamp_ntz_literal(_EPOCH) + interval_literal(MICROSECOND) * unix_micros(
        value
    )
