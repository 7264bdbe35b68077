"""Test that a hot key (a third of all rows) is spread across tasks without AQE or auto-broadcast."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id, when

from martkit.jobs.incremental.daily import backfill_month, postings_with_industry
from martkit.operators import search
from martkit.operators.bands import nearest_peers
from martkit.operators.graph import walk_hierarchy
from martkit.operators.joins import polymorphic_join, union_all
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from martkit.sources.schemas import create_literal_df
from martkit.sources.warehouse import SCHEMAS

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "1000",
    }
    with session_settings(spark, settings):
        yield spark.range(0, ROWS, 1, 8).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def assert_balanced_partitions(df, partition_col) -> None:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    assert sum(sizes) == ROWS and max(sizes) < ROWS / 4


def test_walk_hierarchy_handles_skewed_parent_key(skewed):
    roots_df = skewed.selectExpr("-1 - key AS id", "NULL AS parent").distinct()
    tree_df = walk_hierarchy(
        roots_df.union(skewed.selectExpr("id", "-1 - key")), "id", "parent"
    )
    files = tree_df.where("id >= 0").inputFiles()
    stored_df = skewed.sparkSession.read.parquet(*files).where(
        "node >= 0 AND status = 'rooted'"
    )
    assert_balanced_partitions(stored_df, "_metadata.file_path")


def test_backfill_handles_skewed_company_key(spark, skewed, store):
    month = date(2024, 1, 1)
    jobs_df = skewed.toDF("job_id", "company_id").withColumn(
        "job_posted_date", lit(month)
    )
    feed_df = union_all(
        [create_literal_df(spark, [], SCHEMAS["job_postings_feed"]), jobs_df]
    )
    target = postings_with_industry(store)
    companies_df = skewed.selectExpr(
        "id AS company_id", "string(key) AS company_industry"
    )
    backfill_month(target, feed_df, companies_df, month)
    assert_balanced_partitions(target.read(), "_metadata.file_path")


@pytest.mark.parametrize("hot_kind", ["company", "system"])
def test_polymorphic_join_handles_skewed_join_key(skewed, hot_kind):
    changes_df = skewed.withColumn(
        "kind", when(skewed.key == 0, hot_kind).otherwise("company")
    )
    lookups = {"company": skewed.selectExpr("id AS key", "string(id) AS name")}
    joined_df = polymorphic_join(changes_df, "kind", "key", lookups, "id")
    assert_balanced_partitions(joined_df, spark_partition_id())


def test_nearest_peers_handles_skew_on_both_sides(skewed):
    salaries_df = skewed.selectExpr(
        "id", "'Analyst' AS title", "key + 100000 AS salary"
    )
    options = {"count": 1, "id_column": "id", "spread_by": "id"}
    df = nearest_peers(
        salaries_df, salaries_df, ["title"], "salary", Decimal("0.15"), **options
    )
    assert_balanced_partitions(df, spark_partition_id())


def test_vocabulary_join_handles_skewed_term(skewed, monkeypatch):
    monkeypatch.setattr(search, "_MAX_COMMON_TERMS", 100)
    postings_df = skewed.selectExpr("string(key) AS term", "id")
    joined_df = search.join_vocabulary(
        postings_df, search.document_frequencies(postings_df)
    )
    valid_df = joined_df.where(f"document_count = if(term = '0', {ROWS // 3}, 1)")
    assert_balanced_partitions(valid_df, spark_partition_id())
