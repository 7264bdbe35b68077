"""Date spines, gap filling, rolling averages and gaps-and-islands analysis.

Windows here run over one row per key and day, so their size is bounded by the date range
regardless of how many input rows a key has.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    month,
    quarter,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from martkit.functions.columns import all_not_null
from martkit.functions.numbers import exact_sum
from martkit.operators.joins import lookup_join

_ROWS_PER_BLOCK = 50_000


def _explode_periods(start: date | Column, end: date | Column, step: str) -> Column:
    return explode(sequence(lit(start), lit(end), expr(f"INTERVAL 1 {step}")))


def date_spine(
    spark: SparkSession, output_col: str, start: date, end: date, step: str = "day"
) -> DataFrame:
    """Return one row per day, week, month or year from ``start`` to ``end`` inclusive."""
    return spark.range(1, numPartitions=1).select(
        _explode_periods(start, end, step).alias(output_col)
    )


def date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Return a date dimension covering every day from the earliest to the latest ``date_col``."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(
        _explode_periods(col("first"), col("last"), "day").alias(date_col)
    ).select(
        date_col,
        year(date_col).alias("year"),
        quarter(date_col).alias("quarter"),
        month(date_col).alias("month"),
    )


def fill_gaps(
    totals: DataFrame,
    period_col: str,
    start: date,
    end: date,
    defaults: Mapping[str, float],
    *,
    members: DataFrame | None = None,
    step: str = "day",
) -> DataFrame:
    """Return ``totals`` with exactly one row per period from ``start`` to ``end`` inclusive.

    With ``members``, a table of distinct keys, there is one row per period and member. Missing or
    null measures are filled from ``defaults``.
    """
    if members is None:
        spine = date_spine(totals.sparkSession, period_col, start, end, step)
    else:
        spine = members.withColumn(period_col, _explode_periods(start, end, step))
    filled = lookup_join(spine, totals, spine.columns)
    return filled.fillna(dict(defaults)) if defaults else filled


def trailing_days_window(
    keys: Sequence[str], date_col: str, max_lag: int, min_lag: int = 0
) -> WindowSpec:
    """Return a window from ``max_lag`` to ``min_lag`` days before each row, both inclusive."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(-max_lag, -min_lag)
    )


def with_lagged_values(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    days: int,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Add the values from exactly ``days`` days earlier; ``aliases`` maps source to new columns.

    Where dates are missing, ``lag`` would read the wrong day; this returns null instead.
    """
    lag_window = trailing_days_window(keys, date_col, days, days)
    return daily.withColumns(
        {new: first(old).over(lag_window) for old, new in aliases.items()}
    )


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: Column,
    days: int,
    output_col: str,
) -> DataFrame:
    """Return, for each key and date present, the mean over that date and the preceding ``days``.

    ``value`` should be a decimal, which keeps the sums exact. Rows with a null date are ignored.
    """
    daily = (
        df.where(all_not_null(date_col))
        .groupBy(*keys, date_col)
        .agg(F.sum(value).alias("_total"), count(value).alias("_values"))
    )
    window = trailing_days_window(keys, date_col, days)
    mean = try_divide(
        F.sum("_total").over(window).cast("double"), F.sum("_values").over(window)
    )
    return daily.select(*keys, date_col, mean.alias(output_col))


def moving_mean(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    window_size: int,
    output_col: str,
    rows_per_block: int = _ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the mean of ``value_col`` over each row and the preceding ``window_size - 1`` rows.

    ``position_col`` must number each key's rows without gaps. Rows are split into blocks, and each
    block's last rows are copied into the next, so that blocks can be processed independently.
    """
    rows_per_block = max(rows_per_block, window_size)
    own_block = expr(f"`{position_col}` div {rows_per_block}")
    last_block = expr(f"(`{position_col}` + {window_size - 1}) div {rows_per_block}")
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        df.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumn(output_col, avg(value_col).over(window))
        .where(col("_block") == own_block)
        .drop("_block")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], date_col: str, output_col: str, end: date
) -> DataFrame:
    """Forward-fill each row, unique per key and date, daily until the key's next row or ``end``."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.where(col(date_col) <= end)
        .withColumn("_until", coalesce(date_sub(next_date, 1), lit(end)))
        .withColumn(output_col, explode(sequence(date_col, "_until")))
        .drop("_until")
    )


def find_islands(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return each key's islands: maximal runs of consecutive days that have rows.

    Columns: ``island_start``, ``island_end``, ``consecutive_days``, ``row_count``, and
    ``rising_days``, which counts the days with more rows than the day before.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_consecutive = datediff(date_col, lag(date_col).over(window)) == 1
    daily = (
        df.where(all_not_null(date_col))
        .groupBy(*keys, date_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_island", unix_date(date_col) - row_number().over(window))
        .withColumn(
            "_rose", is_consecutive & (col("_rows") > lag("_rows").over(window))
        )
    )
    islands = daily.groupBy(*keys, "_island").agg(
        F.min(date_col).alias("island_start"),
        F.max(date_col).alias("island_end"),
        count("*").cast("int").alias("consecutive_days"),
        F.sum("_rows").alias("row_count"),
        count_if("_rose").cast("int").alias("rising_days"),
    )
    return islands.drop("_island")


def detect_anomalies(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    count_col: str,
    days: int,
    z_threshold: int,
) -> DataFrame:
    """Flag counts by z-score against the preceding ``days`` days, which must have no gaps.

    Adds ``baseline_mean``, ``baseline_stddev`` and a ``status`` of 'high', 'low' or 'normal'. The
    inequality is squared and cross-multiplied, so rounding never misclassifies a count that is
    exactly on the threshold.
    """
    window = trailing_days_window(keys, date_col, days, 1)
    value = col(count_col).cast("decimal(14,0)")
    n = count("*").over(window)
    total = exact_sum(value).over(window)
    scaled_variance = n * exact_sum(value * value).over(window) - total * total
    scaled_diff = n * value - total
    is_anomaly = (
        scaled_diff * scaled_diff * (n - 1) > z_threshold**2 * n * scaled_variance
    )
    status = when(is_anomaly, when(scaled_diff > 0, "high").otherwise("low")).otherwise(
        "normal"
    )
    return daily.withColumns(
        {
            "baseline_mean": try_divide(total.cast("double"), n),
            "baseline_stddev": sqrt(
                try_divide(scaled_variance.cast("double"), n * (n - 1))
            ),
            "status": status,
        }
    )
