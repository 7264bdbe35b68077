from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, nullifzero, when

from martkit.errors import DataQualityError
from martkit.jobs import history, incremental
from martkit.jobs.common import SALARY_COLUMN, get_latest_per_job
from martkit.jobs.incremental import safe_changes
from martkit.sources.warehouse import read_table
from tests.support import add_file, assert_same_rows, write_warehouse


@pytest.mark.parametrize(
    "job",
    [
        incremental.daily_summary_refresh,
        incremental.log_replay_correction,
        incremental.deterministic_upsert,
    ],
)
def test_incremental_job_is_idempotent(spark, awkward_dir, store, job):
    first_run_df = job(spark, awkward_dir, store.root).drop("merge_action")
    assert_same_rows(
        job(spark, awkward_dir, store.root).drop("merge_action"), first_run_df
    )


def test_reruns_do_not_duplicate_rows_or_lower_high_water_mark(
    spark, awkward_dir, store
):
    incremental.high_water_mark_load(spark, awkward_dir, store.root)
    run_times = [datetime(2024, 2, 1), datetime.max]
    runs_df = incremental.high_water_mark_load(
        spark, awkward_dir, store.root, run_times=run_times
    )
    *_, fourth_run, fifth_run, sixth_run = sorted(runs_df.collect())
    assert fifth_run[1:] == sixth_run[1:] == (0, *fourth_run[2:])
    feed_df = read_table(spark, awkward_dir, "job_postings_feed")
    loaded_df = store.table("feed_history").read().drop("run_no")
    assert_same_rows(loaded_df, feed_df.where("load_timestamp > DATE '2024-01-01'"))


def test_lookback_merge_is_idempotent_and_full_refresh_loads_all_jobs(
    spark, awkward_dir, store
):
    def run_merge(run_date: date, **options):
        return incremental.lookback_merge(
            spark, awkward_dir, store.root, since=run_date, as_of=run_date, **options
        )

    run_merge(date(2024, 2, 1))
    assert_same_rows(run_merge(date(2024, 3, 31)), run_merge(date(2024, 3, 31)))
    expected_df = get_latest_per_job(
        read_table(spark, awkward_dir, "job_postings_feed")
    )
    assert_same_rows(run_merge(date(2024, 3, 31), full_refresh=True), expected_df)


def test_backfill_clears_target_month_when_source_is_empty(spark, tmp_path):
    dates = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 1),
        None,
    ]
    rows = [
        {"job_id": job_id, "job_posted_date": day} for job_id, day in enumerate(dates)
    ]
    df = incremental.window_backfill(
        spark, write_warehouse(tmp_path, job_postings_fact=rows)
    )
    assert_same_rows(df.select("job_id"), [(0,), (3,), (4,)])


def test_upsert_rejects_target_with_duplicate_keys(spark, tmp_path):
    data_dir = write_warehouse(tmp_path, job_postings_fact=[{"job_id": 1}] * 2)
    with pytest.raises(DataQualityError, match="job_id_unique"):
        incremental.deterministic_upsert(spark, data_dir)


def test_batch_is_rolled_back_only_above_threshold(spark, store, published):
    def zero_salaries_below_id(job_id: int):
        salary_expr = when(col("id") < job_id, 0).otherwise(col(SALARY_COLUMN))
        return lambda df: df.withColumn(SALARY_COLUMN, salary_expr)

    table = store.table("postings")
    initial_df = spark.range(100).withColumn(SALARY_COLUMN, lit(1))
    batches = {"three": zero_salaries_below_id(3), "two": zero_salaries_below_id(2)}
    assert (
        safe_changes.apply_batches(table, initial_df, batches)
        .where(f"{SALARY_COLUMN} = 0")
        .count()
        == 2
    )
    assert table.notes() == {"batches": {"three": "undone", "two": "kept"}}
    assert len(published["postings"]) == 1


def test_schema_migration_keeps_existing_columns_readable(
    spark, awkward_dir, store, published
):
    migrated_df = incremental.schema_migration(spark, awkward_dir, store.root)
    old_df, interim_df, _ = published["migrated_postings"]
    assert "salary_range_category" not in old_df.columns
    assert_same_rows(
        interim_df.where("salary_range_category IS NULL").select(*old_df.columns),
        old_df,
    )
    assert_same_rows(
        interim_df.select(*old_df.columns), migrated_df.select(*old_df.columns)
    )


def test_canary_blocks_rollout_of_rule_that_nulls_salaries(spark, awkward_dir, store):
    postings_df = read_table(spark, awkward_dir, "job_postings_fact")
    with pytest.raises(DataQualityError, match="unexpected"):
        safe_changes.run_canary_rollout(
            store, postings_df, nullifzero(SALARY_COLUMN), lit(True)
        )
    assert store.table("salary_canary").exists()
    assert not store.table("uplifted_postings").exists()


def test_time_travel_restore_preserves_pre_restore_state(spark, tmp_path, store):
    changes = [
        {
            "job_id": 1,
            "change_id": day,
            "changed_at": datetime(2024, 3, day),
            SALARY_COLUMN: day,
        }
        for day in (9, 10)
    ]
    data_dir = write_warehouse(tmp_path / "data", job_change_log=changes)
    incremental.time_travel_restore(spark, data_dir, store.root)
    table = store.table("restored_postings")
    assert table.read().first()[SALARY_COLUMN] == 9
    assert store.table("postings_before_restore").read().first()[SALARY_COLUMN] == 10


def test_summary_refresh_handles_late_tied_and_duplicate_rows(spark, tmp_path, store):
    def append_and_refresh(*rows: tuple[int, int, int, int]):
        feed_rows = [
            {
                "feed_id": feed_id,
                "job_id": job_id,
                "load_timestamp": datetime(2024, 3, day),
            }
            | {SALARY_COLUMN: salary, "job_posted_date": date(2024, 3, 20)}
            for feed_id, job_id, day, salary in rows
        ]
        data_dir = add_file(tmp_path, "job_postings_feed", feed_rows)
        summary_df = incremental.daily_summary_refresh(spark, data_dir, store.root)
        return summary_df.select("posting_count", "avg_salary")

    assert_same_rows(
        append_and_refresh((10, 1, 26, 100), (11, 2, 20, 200)), [(2, 150.0)]
    )
    tied_row = (12, 3, 26, 600)
    late_row = (13, 4, 2, 0)
    stale_row = (14, 1, 9, 5)
    duplicate_row = (15, 2, 20, 300)
    assert_same_rows(
        append_and_refresh(tied_row, late_row, stale_row, duplicate_row), [(4, 250.0)]
    )
    assert_same_rows(append_and_refresh((1, 5, 1, 1000)), [(5, 400.0)])


def test_late_arriving_correction_updates_stored_history(spark, tmp_path, store):
    def apply_change(change_id: int, day: int, salary: int | None):
        change = {
            "change_id": change_id,
            "job_id": 1,
            "operation_type": "UPDATE" if salary else "DELETE",
            "changed_at": datetime(2024, 3, day),
            "effective_date": date(2024, 1, 1),
            SALARY_COLUMN: salary,
        }
        data_dir = add_file(tmp_path, "job_change_log", [change, change])
        return history.salaries_as_believed(spark, data_dir, store.root).select(
            SALARY_COLUMN
        )

    assert_same_rows(apply_change(5, 1, 100), [(100,)])
    assert_same_rows(apply_change(2, 10, 200), [(200,)])
    assert_same_rows(apply_change(9, 5, 300), [(200,)])
    assert_same_rows(apply_change(3, 10, None), [])
