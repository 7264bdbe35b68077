from datetime import date

from pyspark.sql.functions import col

from martkit.jobs import storage
from martkit.jobs.storage.partitions import QUARTERLY_PARTITIONS
from martkit.session import session_settings
from martkit.sources.warehouse import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_sample_data_dir,
    get_physical_plan,
)

PROBE_COUNTS_SQL = """
    WITH matches AS (
        SELECT salary_year_avg, true AS "all", job_location = 'Remote' AS location,
               job_posted_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AS date,
               salary_year_avg BETWEEN 100000 AND 200000 AS salary,
               location AND date AND salary AS combined
        FROM job_postings_fact
    )
    SELECT probe, count(*) FILTER (hit) AS row_count,
           sum(salary_year_avg) FILTER (hit)::BIGINT AS salary_sum
    FROM (UNPIVOT matches ON COLUMNS(* EXCLUDE (salary_year_avg)) INTO NAME probe VALUE hit)
    GROUP BY probe"""
MONTHLY_FEED_SQL = """
    SELECT date_trunc('month', load_timestamp)::DATE AS load_month, count(*) AS row_count,
           count(DISTINCT job_id) AS job_count, sum(salary_year_avg)::BIGINT AS salary_sum,
           count(DISTINCT load_timestamp::DATE) AS files_before, 1::BIGINT AS files_after
    FROM job_postings_feed GROUP BY load_month"""


def test_quarter_read_uses_partition_pruning(spark, awkward_dir, store):
    storage.partitioned_layout(spark, awkward_dir, store.root)
    table = store.table("postings_by_quarter", "partition_name")
    quarter_df = QUARTERLY_PARTITIONS.read(table, date(2024, 1, 1), date(2024, 4, 1))
    (scan_line,) = [
        line
        for line in get_physical_plan(quarter_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert "= 2024_q1" in scan_line
    postings_df = read_table(spark, awkward_dir, "job_postings_fact")
    assert_same_rows(
        quarter_df.drop("partition_name"),
        postings_df.where("year(job_posted_date) = 2024"),
    )


def test_bucketed_tables_join_without_shuffle(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(
            storage.bucketed_sorted_layout(spark, awkward_dir)
        )
    job_skills_df = read_table(spark, awkward_dir, "skills_job_dim")
    assert_same_rows(spark.table("skills_job_dim_bucketed"), job_skills_df)


def test_clustering_preserves_all_rows(spark, awkward_dir, store):
    probes_df = storage.multi_axis_clustering(spark, awkward_dir, store.root)
    assert_matches_sql(
        probes_df.drop("files_needed", "files_total"), PROBE_COUNTS_SQL, awkward_dir
    )
    postings_df = read_table(spark, awkward_dir, "job_postings_fact")
    assert_same_rows(store.table("clustered_postings").read(), postings_df)


def test_clustering_enables_file_skipping_for_every_filter(spark):
    for row in storage.multi_axis_clustering(
        spark, get_sample_data_dir("sf0.1")
    ).collect():
        assert (row.files_needed < row.files_total) == (row.probe != "all")


def test_compaction_merges_daily_files_into_monthly_files(spark, awkward_dir, store):
    monthly_stats_df = storage.small_file_compaction(spark, awkward_dir, store.root)
    assert_matches_sql(monthly_stats_df, MONTHLY_FEED_SQL, awkward_dir)
    compacted_df = store.table("landed_feed").read().drop("load_month")
    assert_same_rows(compacted_df, read_table(spark, awkward_dir, "job_postings_feed"))


def test_retention_tiering_is_idempotent(spark, awkward_dir, store):
    storage.retention_tiers(spark, awkward_dir, store.root)
    first_run_files = list_data_files(store.root)
    assert {"tier=hot", "tier=cool", "tier=archive"} < {
        path.parent.name for path in first_run_files
    }
    storage.retention_tiers(spark, awkward_dir, store.root)
    assert list_data_files(store.root) == first_run_files


def test_dev_subset_contains_recent_postings_with_lowest_ids(spark, awkward_dir, store):
    storage.environment_subsets(spark, awkward_dir, store.root, dev_rows=9)
    postings_df = read_table(spark, awkward_dir, "job_postings_fact")
    recent_df = postings_df.where(col("job_posted_date") >= date(2024, 3, 1))
    assert_same_rows(
        store.table("dev/job_postings_fact").read(),
        recent_df.orderBy("job_id").limit(9),
    )
