import pytest

from martkit.errors import LoadError, SchemaError
from martkit.jobs import storage
from martkit.jobs.common import POSTING_COLUMNS_WITH_ID
from martkit.jobs.storage.catalog_tables import upsert_via_staging
from martkit.sources.catalog import CatalogTable, StagingTable
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table
from tests.support import assert_job_matches_sql, assert_same_rows


def test_staged_merge_is_idempotent_and_truncates_staging_table(
    spark, awkward_dir, store
):
    for _ in range(2):
        result_df = storage.staged_catalog_merge(
            spark, awkward_dir, store.root, name="twice"
        )
    assert result_df.sparkSession is not spark
    assert_job_matches_sql(storage.staged_catalog_merge, result_df, awkward_dir)
    reader_session = spark.newSession()
    tables = reader_session.catalog.listTables(pattern="twice*")
    assert sorted(table.name for table in tables) == ["twice", "twice_staging"]
    assert reader_session.sql("SELECT * FROM twice_staging").count() == 0


def test_retry_after_failed_merge_does_not_duplicate_staged_rows(
    spark, awkward_dir, store, monkeypatch
):
    feed_df = read_table(spark, awkward_dir, "job_postings_feed")
    staged_counts = []
    fact = CatalogTable(store, "stopped")
    staging = StagingTable(store, "stopped_staging")
    fact.create_if_missing(feed_df.select(*POSTING_COLUMNS_WITH_ID).limit(0))

    def fail_once(df):
        staged_counts.append(staging.read().count())
        if len(staged_counts) == 1:
            raise OSError("stopped before the merge")
        CatalogTable.refresh(fact, df)

    monkeypatch.setattr(fact, "refresh", fail_once)
    with pytest.raises(OSError, match="stopped"):
        upsert_via_staging(fact, staging, feed_df)
    assert (fact.read().count(), staging.read().count()) == (0, 400)
    upsert_via_staging(fact, staging, feed_df)
    assert staged_counts == [400, 400] and staging.read().count() == 0
    assert fact.read().count() == feed_df.select("job_id").distinct().count()


def test_refresh_preserves_table_name_and_isolates_active_readers(spark, tmp_path):
    table = CatalogTable(TableStore(spark, str(tmp_path / "Ann's marts")), "numbers")
    table.refresh(spark.range(2))
    reader_session = spark.newSession()
    snapshot_df = reader_session.table("numbers")
    table.refresh(table.read().selectExpr("id + 10 AS id"))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(table.read(reader_session), [(10,), (11,)])
    with pytest.raises(SchemaError, match="other columns"):
        table.refresh(spark.range(1).toDF("renamed"))


def test_refresh_allows_only_additive_schema_evolution(spark, store):
    table = CatalogTable(store, "growing")
    reader_session = spark.newSession()
    table.refresh(spark.range(2))
    evolved_df = table.read().selectExpr("id", "array(string(id)) AS tags")
    with pytest.raises(SchemaError, match="other columns"):
        table.refresh(evolved_df)
    with pytest.raises(Exception, match="broken source"):
        failing_df = evolved_df.selectExpr(
            "id", "int(raise_error('broken source')) AS lost"
        )
        table.refresh(failing_df, add_columns=True)
    assert table.read(reader_session).columns == ["id"]

    table.refresh(evolved_df, add_columns=True)
    for columns in (["id"], ["tags", "id"], ["int(id) AS id", "tags", "1 AS more"]):
        with pytest.raises(SchemaError, match="other columns"):
            table.refresh(evolved_df.selectExpr(*columns), add_columns=True)
    assert_same_rows(table.read(reader_session), [(0, ["0"]), (1, ["1"])])

    spark.sql("DROP TABLE growing")
    table.create_if_missing(spark.range(0))
    assert_same_rows(table.read(reader_session), [(0, ["0"]), (1, ["1"])])


def test_multiple_inputs_can_be_staged_together(spark, store):
    with StagingTable(store, "gathered").holding(
        spark.range(1), spark.range(5, 6)
    ) as staged_df:
        assert_same_rows(staged_df, [(0,), (5,)])


def test_loaded_postings_are_visible_in_new_session(spark, awkward_dir, store):
    counts = storage.catalog_table_load(spark, awkward_dir, store.root).collect()
    total = spark.newSession().sql("SELECT count(*) FROM all_postings").first()[0]
    assert total == sum(row.posting_count for row in counts) > 0


def test_rejects_unowned_table_and_invalid_table_name(spark, store):
    spark.range(3).write.saveAsTable("not_ours")
    with pytest.raises(LoadError, match="someone else"):
        StagingTable(store, "not_ours").holding(spark.range(1)).__enter__()
    assert spark.table("not_ours").count() == 3
    with pytest.raises(ValueError, match="not of the form"):
        CatalogTable(store, "two words")
