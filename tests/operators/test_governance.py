import pytest
from pyspark.sql.functions import desc

from martkit.errors import DataQualityError
from martkit.operators import checks
from martkit.operators.access import GRANT_SCHEMA, apply_access_grants
from martkit.operators.dimensions import surrogate_key
from martkit.operators.profiling import content_hash, downcast_integers
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    data = [
        (1, "a", None),
        (1, None, 5),
        (1, "b", 300),
        (2, None, None),
        (None, "a", None),
    ]
    return create_literal_df(spark, data, "id bigint, name string, size bigint")


def test_run_checks_counts_failures_per_check(spark, rows):
    checks_by_name = {
        "unique": checks.UniqueCheck(["id"]),
        "known": checks.ForeignKeyCheck("id", spark.range(2, 3)),
        "named": checks.not_null("name"),
        "accepted": checks.accepted_values("name", ["a", "b"]),
        "small": checks.in_range("size", 0, 5),
        "either": checks.exactly_one_of(["name", "size"]),
    }
    failure_counts = {
        "unique": 2,
        "known": 3,
        "named": 2,
        "accepted": 0,
        "small": 1,
        "either": 2,
    }
    expected = [(name, count, count == 0) for name, count in failure_counts.items()]
    assert_same_rows(checks.run_checks(rows, checks_by_name), expected)
    assert_same_rows(checks_by_name["unique"].failing_rows(rows), rows.where("id = 1"))


def test_failed_check_blocks_publish(rows, store):
    table = store.table("checked")
    table.overwrite(rows.where("id = 2"))
    with pytest.raises(DataQualityError, match=r"unique \(2 rows\)"):
        checks.validate_and_publish(table, rows, {"unique": checks.UniqueCheck(["id"])})
    assert table.read().count() == 1


def test_content_hash_ignores_row_order_but_not_duplicates(rows):
    def compute_hash(df):
        return df.agg(content_hash(rows.columns)).first()[0]

    assert compute_hash(rows) == compute_hash(
        rows.repartition(3).sortWithinPartitions(desc("name"))
    )
    assert compute_hash(rows) != compute_hash(rows.union(rows.where("id = 2")))


def test_downcast_integers_preserves_values(rows):
    downcast_df = downcast_integers(rows)
    assert downcast_df.dtypes == [
        ("id", "tinyint"),
        ("name", "string"),
        ("size", "smallint"),
    ]
    assert_same_rows(downcast_df, rows)


def test_surrogate_keys_do_not_collide_on_nulls_or_delimiters(spark):
    natural_keys = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("null", "a"),
        ('a","b', ""),
        ("a", 'b","'),
    ]
    df = create_literal_df(spark, natural_keys, "x string, y string")
    assert df.select(surrogate_key(["x", "y"])).distinct().count() == len(natural_keys)


def test_access_grants_deduplicate_overlaps_and_deny_by_default(spark):
    df = create_literal_df(
        spark, [(1, "eu"), (2, "us"), (3, None)], "id int, region string"
    )
    # These principals are fictitious test data.
    grants = [
        ("twice", False, "eu", []),
        ("twice", False, "eu", None),
        ("auditor", True, None, []),
        ("auditor", False, "us", ["id"]),
        ("nobody", None, None, []),
    ]
    visible_df = apply_access_grants(
        df, create_literal_df(spark, grants, GRANT_SCHEMA), "region"
    )
    auditor_rows = [("auditor", None, region) for region in ("eu", "us", None)]
    assert_same_rows(visible_df, [("twice", 1, "eu"), *auditor_rows])
