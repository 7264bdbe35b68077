"""Late data handling, watermarks, windows and joins in event time.

Spark's watermark normally tracks the maximum event time. Which rows are dropped then depends on
batch boundaries, and one future-dated row makes all subsequent rows late. Here, lateness depends
only on a row's own event and arrival times, and the watermark tracks arrival time. Results are
therefore independent of batch size, and a future-dated row stays in state until the watermark
reaches it. See ``stragglers`` for handling files that are read out of order.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    make_interval,
    sequence,
    session_window,
    unix_micros,
    window,
)

from martkit.functions.columns import ColumnOrName, all_of
from martkit.functions.dates import (
    MICROSECOND,
    format_duration,
    timestamp_to_ntz,
    interval_literal,
    timestamp_ntz_literal,
    ntz_to_timestamp,
)
from martkit.streaming.salting import NO_SALTING, SaltingConfig

# Watermarks start in 1970, so clock columns are shifted about 10,000 years forward. The offset is
# a whole number of weeks to keep windows aligned.
_CLOCK_OFFSET = timedelta(weeks=520_000)
_MAX_DST_SHIFT = timedelta(hours=2)


@dataclass(frozen=True)
class LatenessPolicy:
    """The allowed lateness of a row: how long after its ``event_time`` it may arrive.

    Batches may overlap in ``arrival_time`` by less than ``disorder`` without rows falling behind
    the watermark.
    """

    event_time: str
    arrival_time: str
    allowed: timedelta
    disorder: timedelta = timedelta(hours=1)

    @property
    def watermark_delay(self) -> timedelta:
        return self.allowed + self.disorder

    def is_late(self) -> Column:
        """Return whether a row exceeds the allowed lateness, or null if its event time is null."""
        return col(self.arrival_time) > col(self.event_time) + interval_literal(
            self.allowed
        )

    def late(self, stream: DataFrame) -> DataFrame:
        """Return the late-arriving rows, for use in a corrections table."""
        return stream.where(self.is_late())

    def clock(self) -> Column:
        """Return a row's event time, shifted by the clock offset used for watermarking."""
        return _to_clock_time(self.event_time)

    def punctual(self, stream: DataFrame, clock_column: str = "clock") -> DataFrame:
        """Return the on-time rows, with their watermarked event time in ``clock_column``.

        Use ``from_clock_time`` to convert that column or its window bounds back to real timestamps.
        """
        on_time_df = stream.where(~self.is_late()).withColumn(
            clock_column, _to_clock_time(self.arrival_time)
        )
        on_time_df = on_time_df.withWatermark(
            clock_column, format_duration(self.watermark_delay)
        )
        # Stateful operators identify the event-time column by its watermark metadata.
        event_clock = self.clock().alias(
            clock_column, metadata=on_time_df.schema[clock_column].metadata
        )
        return on_time_df.select(*stream.columns, event_clock)


def _to_clock_time(time_column: str) -> Column:
    return ntz_to_timestamp(col(time_column) + interval_literal(_CLOCK_OFFSET))


def from_clock_time(clock_column: ColumnOrName) -> Column:
    """Convert a watermarked clock column back to its original timestamp by removing the offset."""
    return timestamp_to_ntz(clock_column) - interval_literal(_CLOCK_OFFSET)


def time_window(
    clock_column: str, size: timedelta, slide: timedelta | None = None
) -> Column:
    """Return a midnight-aligned tumbling window, or a sliding window if ``slide`` is given."""
    return window(clock_column, format_duration(size), format_duration(slide or size))


def overlap_window(start: str, end: Column) -> Column:
    """Return a session window that merges overlapping or touching ``[start, end]`` intervals."""
    gap_seconds = (end - col(start)).cast("decimal(18,6)")
    return session_window(start, make_interval(secs=gap_seconds))


def around(
    table_df: DataFrame,
    time_column: str,
    batch_df: DataFrame,
    batch_time_column: str,
    margin: timedelta,
) -> DataFrame:
    """Filter ``table_df`` to the time range of ``batch_df``, widened by ``margin`` on both sides.

    The bounds are literals, so predicate pushdown skips files and row groups outside the range.
    """
    min_time, max_time = batch_df.agg(
        F.min(batch_time_column), F.max(batch_time_column)
    ).first()
    if min_time is None:
        return table_df.limit(0)
    padding = interval_literal(margin)
    return table_df.where(
        col(time_column).between(
            timestamp_ntz_literal(min_time) - padding,
            timestamp_ntz_literal(max_time) + padding,
        )
    )


def interval_join(
    events_df: DataFrame,
    triggers_df: DataFrame,
    keys: Sequence[str],
    *,
    event_clock: str,
    trigger_clock: str,
    within: timedelta,
    spread_by: str,
    salting: SaltingConfig = NO_SALTING,
) -> DataFrame:
    """Join each event to the triggers with the same keys up to ``within`` earlier, inclusive.

    Both streams need a watermark on their clock column so Spark can evict state that can no longer
    match. The join key includes a time bucket of length ``within``, so each row is compared only
    with rows close in time. To spread hot keys across tasks, events are salted on ``spread_by``
    and triggers are replicated for every salt. Static tables can be joined the same way.
    """

    def time_bucket(clock_column: str) -> Column:
        return floor(unix_micros(clock_column) / (within // MICROSECOND))

    events_df = events_df.withColumn("_salt", salting.one_salt(spread_by))
    triggers_df = triggers_df.withColumn("_salt", explode(salting.all_salts()))
    events_df = events_df.withColumn("_period", time_bucket(event_clock))
    trigger_buckets = sequence(
        time_bucket(trigger_clock), time_bucket(trigger_clock) + 1
    )
    aliases = {name: f"_trigger_{name}" for name in [*keys, "_period", "_salt"]}
    triggers_df = triggers_df.withColumn(
        "_period", explode(trigger_buckets)
    ).withColumnsRenamed(aliases)
    keys_match = all_of(col(name) == col(alias) for name, alias in aliases.items())
    # Spark derives state retention from the interval. Interval arithmetic follows the session's
    # daylight-saving rules, so the range is padded and the exact limit is checked in microseconds.
    trigger_time = col(trigger_clock)
    in_padded_range = col(event_clock).between(
        trigger_time, trigger_time + interval_literal(within + _MAX_DST_SHIFT)
    )
    within_limit = (
        unix_micros(event_clock) - unix_micros(trigger_time) <= within // MICROSECOND
    )
    joined_df = events_df.join(triggers_df, keys_match & in_padded_range & within_limit)
    return joined_df.drop("_period", "_salt", *aliases.values())
