"""Test the daily snapshot job. All change logs are synthetic test data."""

from datetime import date, datetime

import pytest

from martkit.jobs import history
from martkit.sources.tables import Table
from tests.support import assert_same_rows, write_warehouse

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def write_change_log(tmp_path, *changes: tuple) -> str:
    columns = "change_id job_id operation_type changed_at job_title_short salary_year_avg".split()
    rows = [dict(zip(columns, change, strict=True)) for change in changes]
    return write_warehouse(tmp_path / "data", job_change_log=rows)


def get_last_write_plan(spark) -> str:
    """Return the physical operator tree of the session's most recent write, root first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return executions.last().physicalPlanDescription().partition("\n\n")[0]


@pytest.mark.parametrize("since", [JANUARY, date(2023, 11, 20), date(2024, 3, 31)])
def test_snapshot_write_has_no_sort_after_explode(spark, tmp_path, store, since):
    data_dir = write_change_log(
        tmp_path, (1, 1, "INSERT", datetime(2023, 6, 1), "A", 1)
    )
    history.daily_open_snapshot(spark, data_dir, store.root, since=since)
    plan_after_explode, _, _ = get_last_write_plan(spark).partition("Generate")
    assert "WriteFiles" in plan_after_explode and "Sort" not in plan_after_explode


def test_null_and_duplicate_changes_produce_one_row_per_job_per_day(
    spark, tmp_path, store
):
    insert_change = (1, 1, "INSERT", datetime(2024, 1, 30), None, 200_000)
    data_dir = write_change_log(
        tmp_path,
        insert_change,
        insert_change,
        (2, 1, "DELETE", datetime(2024, 2, 2), None, None),
        (3, 2, None, None, "A", None),
        (4, None, "INSERT", datetime(2024, 2, 1), "A", 5),
    )
    date_range = {"since": date(2024, 1, 31), "as_of": date(2024, 2, 2)}
    report_df = history.daily_open_snapshot(spark, data_dir, store.root, **date_range)
    expected_report = [
        (JANUARY, None, 1, 1, 1, 200_000),
        (JANUARY, "A", 1, 1, 0, None),
        (FEBRUARY, None, 1, 0, 0, None),
        (FEBRUARY, "A", 4, 2, 0, 5),
    ]
    assert_same_rows(report_df, expected_report)
    table = Table(spark, store.path("open_postings_daily"))
    assert table.partition_values() == {"2024-01-01", "2024-02-01"}
    expected_job_days = [(31, 1), (1, 1), (31, 2), (1, 2), (2, 2), (1, None), (2, None)]
    assert_same_rows(
        table.read().selectExpr("day(snapshot_date)", "job_id"), expected_job_days
    )


@pytest.mark.parametrize(
    "since", [date(2022, 1, 1), date(2024, 4, 1), date(2024, 6, 1)]
)
def test_snapshot_handles_long_and_empty_date_ranges(spark, tmp_path, since):
    data_dir = write_change_log(
        tmp_path, (1, 1, "INSERT", datetime(2021, 6, 1), "A", 1)
    )
    report_rows = history.daily_open_snapshot(spark, data_dir, since=since).collect()
    assert sum(row.job_days for row in report_rows) == max(
        0, (date(2024, 4, 1) - since).days
    )
