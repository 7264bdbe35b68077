from datetime import date

import pytest

from martkit import cli
from martkit.jobs.incremental.daily import daily_postings
from martkit.sources.warehouse import table_path
from tests.support import assert_same_rows, list_data_files


def test_sql_command_registers_input_tables_and_banding_functions(
    spark, awkward_dir, store
):
    query = "SELECT count(*) n, max(salary_band(salary_year_avg)) top FROM job_postings_feed"
    assert cli.main(["sql", awkward_dir, query, "--save", store.path("result")]) == 0
    assert_same_rows(spark.read.parquet(store.path("result")), [(400, "senior")])


def test_rerunning_a_day_overwrites_only_its_partition(awkward_dir, store):
    source_path = table_path(awkward_dir, "job_postings_feed")
    command = ["load_days", source_path, "--out-dir", store.root, "--env", "staging"]
    table = daily_postings(store, "staging")
    assert cli.main([*command, "--date", "2024-03-28", "--until", "2024-03-31"]) == 0
    rows_before = table.read().collect()
    files_before = set(table.read().inputFiles())
    assert cli.main([*command, "--date", "2024-03-29"]) == 0
    assert_same_rows(table.read(), rows_before)
    changed_files = set(table.read().inputFiles()) ^ files_before
    assert changed_files and all("=2024-03-29/" in path for path in changed_files)


@pytest.mark.parametrize(
    ("day", "environment"), [("2024-02-30", "prod"), ("2024-02-01", "qa")]
)
def test_rejects_invalid_date_or_environment(awkward_dir, store, day, environment):
    options = ["--out-dir", store.root, "--date", day, "--env", environment]
    with pytest.raises(SystemExit):
        cli.main(["load_days", table_path(awkward_dir, "job_postings_feed"), *options])
    assert not list_data_files(store.root)


def test_rejects_missing_source_before_writing(store):
    options = ["--out-dir", store.root, "--date", "2024-02-01", "--env", "prod"]
    assert cli.main(["load_days", store.path("absent"), *options]) == 1
    assert not list_data_files(store.root)
