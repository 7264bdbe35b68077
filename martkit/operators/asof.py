"""As-of (point-in-time) join: match each row to the version in effect at its timestamp."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from martkit.functions.columns import all_not_null
from martkit.functions.dates import interval_literal
from martkit.operators.dedup import keep_last
from martkit.operators.joins import union_all
from martkit.plans.skew import HotKeys, find_hot_keys

# A version sorts before rows with the same timestamp, so they match it.
_SORT_COLUMNS = ("_time", "_is_lookup", "_spread")


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    version_time_column: str,
    *,
    tolerance: timedelta | None = None,
    tiebreak: Sequence[str] = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Add the columns of the key's latest version at or before each row's ``time_column``.

    The added columns are null if there is no such version, if it is more than ``tolerance`` older
    than the row, or if the key or time is null. Among versions with the same timestamp, the one
    with the greatest ``tiebreak`` is used. ``drop_copies`` deduplicates identical rows of ``df``.

    Both sides are unioned and sorted into one timeline per key, so the cost scales with the sum of
    their sizes. A range join would scale with the product of a key's rows and versions.
    """
    left_columns = [name for name in df.columns if name not in keys]
    version_columns = [name for name in versions.columns if name not in keys]

    def add_sort_columns(left_df: DataFrame) -> DataFrame:
        # The hash acts as a salt, so rows sharing a key and timestamp can be split across slices.
        sort_columns = {
            "_time": col(time_column),
            "_is_lookup": lit(True),
            "_spread": xxhash64(*left_columns),
        }
        return left_df.withColumns(sort_columns)

    changes = versions.where(all_not_null(*keys, version_time_column)).select(
        *keys,
        col(version_time_column).alias("_time"),
        lit(False).alias("_is_lookup"),
        lit(0).cast("bigint").alias("_spread"),
        struct(*version_columns).alias("_version"),
    )
    version_order = [f"_version.{name}" for name in (version_time_column, *tiebreak)]
    hot_keys = find_hot_keys(
        union_all([add_sort_columns(df), changes]), keys, _SORT_COLUMNS
    )
    timeline = union_all(
        [
            add_sort_columns(df.distinct() if drop_copies else df),
            keep_last(changes, [*keys, *_SORT_COLUMNS], version_order),
        ]
    ).withColumn("_slice", hot_keys.slice_number if hot_keys else lit(0))
    if hot_keys:
        timeline = union_all(
            [
                timeline,
                _get_slice_start_versions(changes, keys, version_order, hot_keys),
            ]
        )
    window = Window.partitionBy(*keys, "_slice").orderBy("_time", "_is_lookup")
    latest_version = last("_version", True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = timeline.withColumn("_match", latest_version).where("_is_lookup")
    if tolerance is not None:
        age = col(time_column) - col("_match")[version_time_column]
        matched = matched.withColumn(
            "_match", when(age <= interval_literal(tolerance), col("_match"))
        )
    return matched.select(*df.columns, "_match.*")


def _get_slice_start_versions(
    changes: DataFrame,
    keys: Sequence[str],
    version_order: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return, for each slice of a hot key, the version in effect at the start of the slice."""
    hot_changes = changes.where(hot_keys.is_hot).withColumn(
        "_slice", hot_keys.slice_number
    )
    next_change_slice = lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    return (
        keep_last(hot_changes, [*keys, "_slice"], version_order)
        .withColumn("_until", coalesce(next_change_slice, hot_keys.last_slice))
        .where("_slice < _until")
        .withColumn("_slice", explode(sequence(col("_slice") + 1, "_until")))
        .drop("_until")
    )
