"""Skew-tolerant window functions for groups of any size.

A Spark window sorts a whole group in one task. ``OrderedGroups`` splits large groups into ordered
slices instead. Each slice is scanned independently, and its local result is combined with state
carried over from the other slices through one summary row per slice. The result is identical to
that of a regular window.

    groups = OrderedGroups.of(events, ["user_id"], ["time", "event_id"])
    groups.scan(events, last_page=lag("page"), spent=running_sum("amount"))
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    first,
    flatten,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
)

from martkit.functions.columns import ColumnOrName, to_column, is_true, named
from martkit.operators.joins import lookup_join
from martkit.plans.lineage import materialise
from martkit.plans.skew import HotKeys, find_hot_keys, log_scale_slice

_SLICE_COLUMN = "_slice"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps that can be evaluated per slice.

    ``within`` computes the local result from the row's own slice. ``summarise`` aggregates a slice,
    given the rows' sort key. ``across`` turns a group's summaries into the state each slice
    inherits, and ``combine`` merges that state with the local result. If a summary needs several
    rows, ``trailing`` collects them for each row, and ``summarise`` receives that column before the
    sort key.
    """

    within: Callable[[WindowSpec], Column]
    summarise: Callable[..., Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False
    trailing: Callable[[WindowSpec], Column] | None = None


def _null_safe_add(own: Column, inherited: Column) -> Column:
    return coalesce(own + inherited, own, inherited)


def _offset_scan(
    value: ColumnOrName, offset: int, default: object, backward: bool
) -> Scan:
    if offset < 1:
        raise ValueError("the offset must be at least 1")
    # Wrap the value in a struct to distinguish a null value from a missing row.
    value_struct = struct(to_column(value).alias("value"))
    default_struct = struct(lit(default).alias("value"))
    shift_fn, boundary_agg = (F.lead, min_by) if backward else (F.lag, max_by)
    if offset == 1:
        return Scan(
            within=lambda window: shift_fn(value_struct).over(window),
            summarise=lambda sort_key: boundary_agg(value_struct, sort_key),
            across=lambda summary, window: shift_fn(summary).over(window),
            combine=lambda own, inherited: coalesce(own, inherited, default_struct)[
                "value"
            ],
        )

    def collect_trailing(
        values: Column, window: WindowSpec, frame_end: int = -1
    ) -> Column:
        return collect_list(values).over(
            window.rowsBetween(frame_end + 1 - offset, frame_end)
        )

    def get_offset_value(own: Column, inherited: Column) -> Column:
        preceding = concat(coalesce(inherited, array()), own)
        return coalesce(try_element_at(preceding, lit(-offset)), default_struct)[
            "value"
        ]

    # Each slice carries over its last ``offset`` values. The offset may span several slices.
    return Scan(
        within=lambda window: collect_trailing(value_struct, window),
        summarise=boundary_agg,
        across=lambda tails, window: flatten(collect_trailing(tails, window)),
        combine=get_offset_value,
        backward=backward,
        trailing=lambda window: collect_trailing(value_struct, window, frame_end=0),
    )


def lag(value: ColumnOrName, offset: int = 1, default: object = None) -> Scan:
    """Return the value ``offset`` rows earlier, even if null, or ``default`` if no row exists."""
    return _offset_scan(value, offset, default, backward=False)


def lead(value: ColumnOrName, offset: int = 1, default: object = None) -> Scan:
    """Return the value ``offset`` rows later, even if null, or ``default`` if no row exists."""
    return _offset_scan(value, offset, default, backward=True)


def running_sum(value: ColumnOrName) -> Scan:
    """Return the cumulative sum from the group's first row through the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summarise=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, -1)
        ),
        combine=_null_safe_add,
    )


def running_count(condition: ColumnOrName) -> Scan:
    """Return the cumulative count of rows that satisfy ``condition``."""
    return running_sum(is_true(condition).cast("int"))


def row_number() -> Scan:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> Scan:
    """Return the sum over the whole group."""
    return Scan(
        within=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summarise=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(_START, _END)
        ),
        combine=lambda own, inherited: coalesce(inherited, own),
    )


def first_value(value: ColumnOrName) -> Scan:
    """Return the value in the group's first row, even if it is null."""
    value_struct = struct(to_column(value).alias("value"))
    return Scan(
        within=lambda window: first(value_struct).over(window.rowsBetween(_START, 0)),
        summarise=lambda sort_key: min_by(value_struct, sort_key),
        across=lambda summary, window: first(summary).over(
            window.rowsBetween(_START, 0)
        ),
        combine=lambda own, inherited: coalesce(inherited, own)["value"],
    )


def last_known(value: ColumnOrName, *, skip_own: bool = False) -> Scan:
    """Forward-fill with the last non-null value. ``skip_own`` excludes the current row."""
    return _nearest_non_null_scan(value, max_by, skip_own)


def next_known(value: ColumnOrName, *, skip_own: bool = False) -> Scan:
    """Backfill with the next non-null value. ``skip_own`` excludes the current row."""
    return replace(_nearest_non_null_scan(value, min_by, skip_own), backward=True)


def _nearest_non_null_scan(
    value: ColumnOrName, boundary_agg: Callable, skip_own: bool
) -> Scan:
    frame_end = -1 if skip_own else 0
    return Scan(
        within=lambda window: last(value, True).over(
            window.rowsBetween(_START, frame_end)
        ),
        summarise=lambda sort_key: boundary_agg(
            value, when(isnotnull(value), sort_key)
        ),
        across=lambda summary, window: last(summary, True).over(
            window.rowsBetween(_START, -1)
        ),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``slice_number`` must be non-decreasing in sort order. If ``is_hot`` is set, only the groups it
    matches are split into multiple slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None = None
    is_hot: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Detect hot keys in ``rows`` and slice only those groups; the rest use a regular window.

        The result can be reused for any DataFrame with these columns, such as ``rows`` after
        deduplication.
        """
        return cls.around(find_hot_keys(rows, keys, order_by), keys, order_by)

    @classmethod
    def around(
        cls, hot_keys: HotKeys | None, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Slice the groups in ``hot_keys``, already detected for the same keys and sort order."""
        if hot_keys is None:
            return cls(keys, order_by)
        return cls(keys, order_by, hot_keys.slice_number, hot_keys.is_hot)

    @classmethod
    def by_magnitude(cls, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Slice every group on a log scale of its first sort column, a mostly unique number."""
        return cls(keys, order_by, log_scale_slice(order_by[0]))

    @property
    def is_sliced(self) -> Column:
        """Whether a row's group may span multiple slices."""
        return (
            lit(self.slice_number is not None) if self.is_hot is None else self.is_hot
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per named scan."""
        if self.slice_number is None:
            inherited = {name: lit(None) for name in scans}
            return self._combine(rows, self.keys, scans, inherited)
        rows = rows.withColumn(_SLICE_COLUMN, self.slice_number)
        slice_keys = [*self.keys, _SLICE_COLUMN]
        aliases = {name: f"_inherited_{name}" for name in scans}
        inherited_df = self._inheritance(rows, scans).withColumnsRenamed(aliases)
        rows = lookup_join(rows, inherited_df, slice_keys)
        inherited = {name: col(alias) for name, alias in aliases.items()}
        return self._combine(rows, slice_keys, scans, inherited).drop(
            _SLICE_COLUMN, *aliases.values()
        )

    def _combine(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        scans: Mapping[str, Scan],
        inherited: Mapping[str, Column],
    ) -> DataFrame:
        results = {}
        for name, scan in scans.items():
            local_result = scan.within(
                _build_window(partition_by, self.order, scan.backward)
            )
            results[name] = scan.combine(local_result, inherited[name])
        return rows.withColumns(results)

    def _inheritance(self, rows: DataFrame, scans: Mapping[str, Scan]) -> DataFrame:
        """Return one row per slice with the state each scan inherits from the other slices."""
        if self.is_hot is not None:
            rows = rows.where(self.is_hot)
        sort_key = struct(*self.order)
        slice_keys = [*self.keys, _SLICE_COLUMN]
        aggregates = {}
        for name, scan in scans.items():
            if scan.trailing:
                trailing_values = scan.trailing(
                    _build_window(slice_keys, self.order, scan.backward)
                )
                rows = rows.withColumn(f"_trailing_{name}", trailing_values)
                aggregates[name] = scan.summarise(f"_trailing_{name}", sort_key)
            else:
                aggregates[name] = scan.summarise(sort_key)
        summaries_df = rows.groupBy(*slice_keys).agg(*named(aggregates))
        inherited_df = summaries_df.withColumns(
            {
                name: scan.across(
                    col(name), _build_window(self.keys, [_SLICE_COLUMN], scan.backward)
                )
                for name, scan in scans.items()
            }
        )
        if self.is_hot is None:
            return inherited_df
        # The total number of hot-key slices is bounded, so this table is always safe to broadcast.
        return broadcast(materialise(inherited_df))


def _build_window(
    partition_by: Sequence[str], order_by: Sequence[str], backward: bool
) -> WindowSpec:
    direction = desc if backward else asc
    return Window.partitionBy(*partition_by).orderBy(
        *(direction(name) for name in order_by)
    )
