"""Sessions, runs, funnels, milestones and retention over event tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    unix_micros,
    when,
)

from martkit.functions.columns import is_true, all_not_null
from martkit.functions.dates import (
    MICROSECOND,
    interval_literal,
    month_start,
    calendar_month_diff,
    ntz_to_timestamp,
)
from martkit.operators.joins import union_with_label, lookup_join
from martkit.operators.ordered import OrderedGroups


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one after inactivity longer than ``gap``.

    Returns partial session aggregates with the keys, ``session_no``, the ``dimensions``
    (low-cardinality columns), ``first_time``, ``last_time`` and the ``events`` count.

    A time bucket of length ``gap`` cannot contain a session break. Events are therefore aggregated
    per bucket before the shuffle, so even the hottest key sends few rows to the window.
    """
    time_bucket = floor(
        unix_micros(ntz_to_timestamp(time_column)) / (gap // MICROSECOND)
    )
    partial_sessions = (
        events.where(all_not_null(time_column))
        .groupBy(*keys, *dimensions, time_bucket.alias("_period"))
        .agg(
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            count("*").alias("events"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("first_time", *dimensions)
    last_seen = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_paused", col("first_time") > last_seen + interval_literal(gap)
        )
        .withColumn("session_no", (count_if("_paused").over(window) + 1).cast("int"))
        .drop("_period", "_paused")
    )


def runs(
    events: DataFrame, groups: OrderedGroups, value_column: str, min_length: int = 1
) -> DataFrame:
    """Return each group's maximal runs of consecutive events with the same ``value_column``.

    ``run_length`` counts a run's events; ``first`` and ``last`` are structs of the order columns.
    Runs are found within each slice, and only those at a slice boundary are considered for merging.
    """
    meets_min_length = col("run_length") >= min_length
    runs_df = _find_runs_within_slices(events, groups, value_column)
    if groups.slice_number is not None:
        may_span_slices = col("_at_edge") & groups.is_sliced
        runs_df = runs_df.withColumn("_at_edge", may_span_slices).where(
            meets_min_length | col("_at_edge")
        )
        runs_df = _merge_runs_across_slices(runs_df, groups.keys, value_column)
    return runs_df.where(meets_min_length).select(
        *groups.keys, value_column, "first", "last", "run_length"
    )


def _find_runs_within_slices(
    events: DataFrame, groups: OrderedGroups, value_column: str
) -> DataFrame:
    slice_number = lit(0) if groups.slice_number is None else groups.slice_number
    window = Window.partitionBy(*groups.keys, "_slice").orderBy(*groups.order)
    value_struct = struct(value_column)
    sort_key = struct(*groups.order)
    window_columns = {
        "_place": row_number().over(window).cast("bigint"),
        "_before": lag(value_struct).over(window),
        "_after": lead(value_struct).over(window),
    }
    run_start = when(
        ~equal_null(value_struct, "_before"),
        struct("_place", sort_key.alias("position")),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("_slice", slice_number)
        .withColumns(window_columns)
        .withColumn("_start", last(run_start, True).over(running_window))
        .where(~equal_null(value_struct, "_after"))
        .select(
            *groups.keys,
            "_slice",
            value_column,
            col("_start.position").alias("first"),
            sort_key.alias("last"),
            expr("_place - _start._place + 1 AS run_length"),
            expr("_start._place = 1 OR _after IS NULL AS _at_edge"),
        )
    )


def _merge_runs_across_slices(
    runs_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Merge a slice's last run with the next slice's first run when their values are equal."""
    # A key's boundary runs share a window partition; every other run is complete and gets its own.
    runs_df = runs_df.withColumn("_alone", when(~col("_at_edge"), col("first")))
    window = Window.partitionBy(*keys, "_alone").orderBy("first")
    is_new_slice = col("_slice") != lag("_slice").over(window)
    continues_run = is_new_slice & equal_null(
        value_column, lag(value_column).over(window)
    )
    return (
        runs_df.withColumn("_starts", ~is_true(continues_run))
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(*keys, "_alone", "_run", value_column)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("run_length").alias("run_length"),
        )
    )


def funnel_progress(
    events: DataFrame, keys: Sequence[str], time_column: str, steps: Sequence[Column]
) -> DataFrame:
    """Return one row per key and ``step_no`` that it reached, with the earliest ``reached_at``.

    A step must occur strictly after the previous one; other events may occur in between. Each
    step joins its events to a single row per key, so repeated events cause no join fan-out.
    """
    events = events.where(all_not_null(time_column))
    reached_by_step: dict[int, DataFrame] = {}
    for step_no, condition in enumerate(steps, start=1):
        step_events = events.where(condition).select(*keys, time_column)
        if reached_by_step:
            step_events = lookup_join(
                step_events, reached_by_step[step_no - 1], keys, "inner"
            )
            step_events = step_events.where(col(time_column) > col("reached_at"))
        reached_by_step[step_no] = step_events.groupBy(*keys).agg(
            F.min(time_column).alias("reached_at")
        )
    return union_with_label("step_no", reached_by_step)


def milestone_dates(time_column: str, milestones: Mapping[str, Column]) -> list[Column]:
    """Return aggregate expressions for the date on which each named milestone was first met."""
    return [
        F.min(when(condition, to_date(time_column))).alias(name)
        for name, condition in milestones.items()
    ]


def monthly_cohorts(
    events: DataFrame, entity_column: str, time_column: str, max_months: int
) -> DataFrame:
    """Group entities by first active month and count those active up to ``max_months`` later.

    Returns ``cohort_month``, ``months_since_cohort`` and ``active``, with each cohort's
    ``cohort_size`` and ``back_next_day``, the number of entities active the day after their first.
    """
    valid_events = events.where(all_not_null(entity_column, time_column))
    active_days = valid_events.select(
        entity_column, to_date(time_column).alias("day")
    ).distinct()
    first_day = F.min("day").over(Window.partitionBy(entity_column))
    monthly_activity = (
        active_days.withColumn("first_day", first_day)
        .groupBy(
            entity_column,
            month_start("first_day").alias("cohort_month"),
            calendar_month_diff("first_day", "day").alias("months_since_cohort"),
        )
        .agg(bool_or(datediff("day", "first_day") == 1).alias("next_day"))
        .groupBy("cohort_month", "months_since_cohort")
        .agg(count("*").alias("active"), count_if("next_day").alias("back_next_day"))
    )
    cohort_window = Window.partitionBy("cohort_month")
    cohort_totals = {
        # Every entity is active in its first month, so the maximum count is the cohort size.
        "cohort_size": F.max("active").over(cohort_window),
        "back_next_day": F.sum("back_next_day").over(cohort_window),
    }
    return monthly_activity.withColumns(cohort_totals).where(
        col("months_since_cohort") <= max_months
    )
