"""Detect hot keys that are too large for one task, and compute range boundaries to split them.

Sampling only affects how work is distributed. Every row is still processed, so results never
depend on the sample.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    from_json,
    lit,
    log1p,
    map_from_arrays,
    row_number,
    signum,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from martkit.functions.columns import ColumnOrName, to_column
from martkit.session import get_shuffle_partitions

# Session setting for the row count at which a key is hot. Defaults to half of an average
# shuffle partition, and at least MIN_HOT_KEY_ROWS.
HOT_KEY_ROWS_SETTING = "spark.martkit.hotKeyRows"
MIN_HOT_KEY_ROWS = 50_000

# A hot key must also hold at least about 1 / MAX_HOT_KEYS of all rows. This bounds the sample size
# and the number of hot keys and boundaries, regardless of input size.
MAX_HOT_KEYS = 4096
_SAMPLES_PER_HOT_KEY = 128
_MIN_SLICES_PER_HOT_KEY = 4
# A key is hot at this fraction of the expected sample count, so sampling error rarely hides one.
_MIN_SAMPLE_HIT_RATIO = 0.75

_SLICES_PER_LOG_UNIT = 128


@dataclass(frozen=True)
class HotKeys:
    """Per-row expressions: whether the key is hot, the row's slice, and the key's last slice.

    A hot key's slices are numbered consecutively in sort order. Other keys have slice 0.
    """

    is_hot: Column
    slice_number: Column
    last_slice: Column


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    row_count: int | None = None,
) -> HotKeys | None:
    """Detect hot keys and split each into even slices by ``order_by``; None if there are none.

    This scans the key and sort columns twice, so pass a DataFrame from before any shuffle. An
    approximate ``row_count``, if known, skips the first scan.
    """
    total_rows = df.count() if row_count is None else row_count
    threshold = _get_hot_key_threshold(df, total_rows)
    if total_rows <= threshold:
        return None
    # A key whose hash collides with a hot key's is sliced unnecessarily, which is harmless.
    key_hash = xxhash64(*keys) if keys else lit(0)
    point = struct(key_hash.alias("key_hash"), *order_by)
    points = df.select(point.alias("point"))
    expected_samples = min(threshold, _SAMPLES_PER_HOT_KEY)
    step = max(1, expected_samples // _MIN_SLICES_PER_HOT_KEY)
    key_window = Window.partitionBy("point.key_hash")
    boundaries = (
        points.sample(fraction=expected_samples / threshold, seed=0)
        .withColumn("hits", count("*").over(key_window))
        .withColumn("place", row_number().over(key_window.orderBy("point")))
        .where(
            (col("hits") >= _MIN_SAMPLE_HIT_RATIO * expected_samples)
            & (col("place") % step == 0)
        )
        .select("point.key_hash", cut_text(col("point")).alias("point"))
        .collect()
    )
    if not boundaries:
        return None
    boundary_counts = Counter(sorted(row.key_hash for row in boundaries))
    is_hot = key_hash.isin(*boundary_counts)
    slice_number = find_range_index(
        point, [row.point for row in boundaries], points.schema["point"].dataType
    )
    end_indices = list(accumulate(boundary_counts.values()))
    last_slices = map_from_arrays(
        lit(list(boundary_counts)).cast("array<bigint>"), lit(end_indices)
    )
    return HotKeys(
        is_hot, when(is_hot, slice_number).otherwise(0), last_slices[key_hash]
    )


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key, as a list that can be persisted."""
    total_rows = df.count()
    threshold = _get_hot_key_threshold(df, total_rows)
    if total_rows <= threshold:
        return []
    expected_samples = min(threshold, _SAMPLES_PER_HOT_KEY)
    counts = (
        df.sample(fraction=expected_samples / threshold, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
    )
    return sorted(
        key
        for key, _ in counts.where(
            col("count") >= _MIN_SAMPLE_HIT_RATIO * expected_samples
        ).collect()
    )


def _get_hot_key_threshold(df: DataFrame, total_rows: int) -> int:
    spark = df.sparkSession
    default = max(MIN_HOT_KEY_ROWS, total_rows // (2 * get_shuffle_partitions(spark)))
    return max(
        int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(default))),
        total_rows // MAX_HOT_KEYS,
        1,
    )


def cut_text(point: Column) -> Column:
    """Serialise a struct as a JSON boundary for ``find_range_index``, with microsecond precision."""
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return to_json(
        point, {"timestampNTZFormat": ts_format, "timestampFormat": f"{ts_format}XXX"}
    )


def find_range_index(
    point: Column, boundaries: Sequence[str], point_type: StructType
) -> Column:
    """Count the ``boundaries`` at or below the struct ``point``, using binary search.

    The boundaries are JSON objects, so thousands of them can enter the plan as one literal.
    """
    sorted_bounds = sort_array(
        from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(point_type))
    )
    strides = [
        1 << bit for bit in reversed(range(max(1, len(boundaries).bit_length())))
    ]

    def advance(index: Column, stride: Column) -> Column:
        probe = index + stride
        return when(try_element_at(sorted_bounds, probe) <= point, probe).otherwise(
            index
        )

    return aggregate(lit(strides), lit(0), advance)


def log_scale_slice(value: ColumnOrName) -> Column:
    """Bucket a number into ordered log-scale slices, each with a relative width under 1%.

    This requires no scan of the data, and all 64-bit integers fit in about 11,000 slices.
    """
    number = to_column(value).cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _SLICES_PER_LOG_UNIT)
