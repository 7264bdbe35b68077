"""Slowly changing dimensions and periodic snapshots.

Validity intervals include ``valid_from`` and exclude ``valid_to``, which is null for open versions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    equal_null,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from martkit.functions.columns import any_of, is_true
from martkit.operators.changelog import ChangeLog
from martkit.operators.merge import join_old_and_new
from martkit.operators.ordered import OrderedGroups, lead, lag, running_count
from martkit.operators.timeseries import forward_fill


def drop_consecutive_duplicates(
    df: DataFrame, groups: OrderedGroups, value_columns: Sequence[str]
) -> DataFrame:
    """Keep each group's first row and every row whose ``value_columns`` differ from the previous row."""
    state = struct(*value_columns)
    lagged_df = groups.scan(df, _before=lag(state))
    return lagged_df.where(~equal_null(state, "_before")).drop("_before")


def scd2_build(changelog: ChangeLog) -> DataFrame:
    """Build an SCD type 2 dimension: one row per key and version, with its validity interval.

    Entries that change no tracked value do not create a version. Only the last entry for each key
    and timestamp is used, so intervals are never empty.
    """
    groups = OrderedGroups.of(changelog.entries, changelog.keys, [changelog.time])
    states = changelog.last_entries(changelog.time).select(
        *changelog.keys,
        changelog.time,
        when(~changelog.is_delete, struct(*changelog.values)).alias("_state"),
    )
    is_not_deleted = isnotnull("_state")
    versions = groups.scan(
        drop_consecutive_duplicates(states, groups, ["_state"]),
        valid_to=lead(changelog.time),
        version_no=running_count(is_not_deleted),
    )
    return versions.where(is_not_deleted).select(
        *changelog.keys,
        col("version_no").cast("int"),
        "_state.*",
        col(changelog.time).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def to_open_versions(snapshot: DataFrame, updated_at: str) -> DataFrame:
    """Convert snapshot rows to open versions that are valid from their ``updated_at``."""
    null_valid_to = lit(None).cast(snapshot.schema[updated_at].dataType)
    return snapshot.withColumnRenamed(updated_at, "valid_from").withColumn(
        "valid_to", null_valid_to
    )


def scd2_apply(
    dimension: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    updated_at: str,
    compare_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Merge a snapshot with one row per key into an SCD type 2 dimension and return the result.

    A row supersedes the open version if it is strictly newer and, when ``compare_columns`` is given,
    differs in at least one of those columns. Keys missing from the snapshot stay open.
    """
    incoming = to_open_versions(snapshot, updated_at).select(*dimension.columns)
    is_new_version = col("new.valid_from") > col("old.valid_from")
    if compare_columns is not None:
        is_new_version &= any_of(
            ~equal_null(f"old.{name}", f"new.{name}") for name in compare_columns
        )
    closed_version = col("old").withField("valid_to", col("new.valid_from"))
    versions = when(is_new_version, array(closed_version, "new")).otherwise(
        array(coalesce("old", "new"))
    )
    joined = join_old_and_new(dimension.where("valid_to IS NULL"), incoming, keys)
    return dimension.where("valid_to IS NOT NULL").unionByName(
        joined.select(inline(versions))
    )


def scd3_build(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Build an SCD type 3 dimension with each key's ``current_value`` and ``previous_value``.

    A change is a row whose value differs from the previous row. ``move_count`` is the number of
    changes, and ``moved_at`` is the value of the first ``order_by`` column at the latest change.
    """
    entries = df.select(*keys, *order_by, value_column)
    lagged_df = OrderedGroups.of(entries, keys, order_by).scan(
        entries.distinct(), _before=lag(struct(value_column))
    )
    sort_key = struct(*order_by)
    is_changed = is_true(col("_before") != struct(value_column))
    return lagged_df.groupBy(*keys).agg(
        max_by(value_column, sort_key).alias("current_value"),
        max_by(f"_before.{value_column}", when(is_changed, sort_key)).alias(
            "previous_value"
        ),
        F.max(when(is_changed, col(order_by[0]))).alias("moved_at"),
        count_if(is_changed).alias("move_count"),
    )


def daily_snapshots(
    changelog: ChangeLog, start_date: date, end_date: date
) -> DataFrame:
    """Return the table's end-of-day state for each ``snapshot_date`` from ``start_date`` to ``end_date``.

    Entries are first deduplicated by key and day, so window size is bounded by the number of days.
    """
    dated_entries = changelog.entries.withColumn(
        "_day", greatest(to_date(changelog.time), lit(start_date))
    )
    daily_entries = changelog.with_entries(
        dated_entries.where(col("_day") <= end_date)
    ).last_entries("_day")
    snapshots = forward_fill(
        daily_entries, changelog.keys, "_day", "snapshot_date", end_date
    )
    return snapshots.where(~changelog.is_delete).select(
        "snapshot_date", *changelog.keys, *changelog.values
    )
