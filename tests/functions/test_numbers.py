from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from martkit.functions import numbers
from martkit.sources.schemas import create_literal_df
from tests.support import evaluate

BIGINTS = st.integers(-(2**63), 2**63 - 1)


def round_exact(numerator: int, denominator: int, places: int) -> Fraction | None:
    if not denominator:
        return None
    scaled = Fraction(numerator, denominator) * 10**places
    rounded_abs = int(abs(scaled) + Fraction(1, 2))
    return Fraction(rounded_abs if scaled > 0 else -rounded_abs, 10**places)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(BIGINTS, BIGINTS), min_size=20), st.sampled_from([0, 2, 6]))
@example(
    [(201, 200), (-201, 200), (1, 0), (1005 * 10**12 - 1, 10**15), (2**63 - 1, 1)], 2
)
@example([(1, 2 * 10**6), (1, 2 * 10**6 + 1)], 6)
def test_rounded_ratio_is_exact(spark, pairs, places):
    df = create_literal_df(spark, pairs, "a bigint, b bigint")
    for a, b, ratio in df.select(
        "*", numbers.rounded_ratio("a", "b", places)
    ).collect():
        assert ratio == round_exact(a, b, places)


def test_rounded_mean_avoids_bigint_overflow(spark):
    df = create_literal_df(spark, [(2**63 - 1,), (2**63 - 2,), (None,)], "x bigint")
    assert df.agg(numbers.rounded_mean("x", 0)).first()[0] == 2**63 - 1


def test_weighted_mean_ignores_weights_of_null_values(spark):
    df = create_literal_df(
        spark, [(10, 1), (20, 3), (None, 100), (99, None)], "x int, w int"
    )
    assert df.agg(numbers.weighted_mean("x", "w")).first()[0] == 17.5


def test_banding_is_half_open_and_matches_sql_function(spark):
    banding = numbers.Banding([0, 10], ["below", "it's in", "above"], null_label="none")
    banding.register(spark, "test_band")
    values = [-0.5, 0.0, 9.99, 10.0, None]
    labels = ["below", "it's in", "it's in", "above", "none"]
    assert evaluate(spark, banding.of("x"), values, "double") == labels
    assert evaluate(spark, expr("test_band(x)"), values, "double") == labels


def test_banding_requires_one_label_per_band():
    with pytest.raises(ValueError, match="one label more"):
        numbers.Banding([1, 2], ["a", "b"])


def test_pack_flags_starts_at_least_significant_bit(spark):
    flags = numbers.pack_flags(col("x") > 0, col("x") > 5, col("x") % 2 == 0)
    assert evaluate(spark, flags, [1, 7, 8, None], "int") == [1, 3, 7, 0]
    assert evaluate(spark, numbers.has_flags(flags, 5), [1, 2], "int") == [False, True]


def test_clip_upper_preserves_nulls(spark):
    assert evaluate(spark, numbers.clip_upper("x", 5), [4, 6, None], "int") == [
        4,
        5,
        None,
    ]


def test_narrowest_integer_type_at_boundaries(spark):
    narrowest_type = numbers.narrowest_integer_type(col("x"), col("x"))
    values = [-128, 128, -32769, 2**31, -(2**63), None]
    expected = ["tinyint", "smallint", "int", "bigint", "bigint", None]
    assert evaluate(spark, narrowest_type, values, "bigint") == expected
