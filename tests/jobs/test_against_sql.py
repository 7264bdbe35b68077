"""Check that every job with equivalent SQL matches the result of that SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from martkit.errors import DataQualityError
from martkit.jobs import get_all_jobs, get_equivalent_sql
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from tests.support import (
    assert_job_matches_sql,
    get_sample_data_dir,
    get_physical_plan,
    write_warehouse,
)

JOBS = {name: job for name, job in get_all_jobs().items() if get_equivalent_sql(job)}

# The edge-case warehouse also runs with a low hot-key threshold and a time zone that observes DST.
EDGE_CASE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "8",
    "spark.sql.session.timeZone": "America/New_York",
}
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df) -> None:
    plan = get_physical_plan(df)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.fixture(scope="module", autouse=True)
def plans_of_writes_are_checked():
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def warehouse(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def outcomes(request, spark, warehouse, awkward_dir, tmp_path_factory):
    """Validate the selected jobs in a thread pool, since a single job leaves most cores idle."""
    data_dir = {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": write_warehouse(tmp_path_factory.mktemp("empty")),
    }[warehouse]
    # On the sample data, all jobs share one output directory and must not conflict with each other.
    out_dir = str(tmp_path_factory.mktemp("marts")) if warehouse == "sample" else None

    def validate_job(name: str) -> None:
        job = JOBS[name]
        writes_output = "out_dir" in inspect.signature(job).parameters
        result_df = (
            job(spark, data_dir, out_dir) if writes_output else job(spark, data_dir)
        )
        assert_scalable_plan(result_df)
        assert_job_matches_sql(job, result_df, data_dir)

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests]
    selected_jobs = [case["name"] for case in cases if case["warehouse"] == warehouse]
    settings = EDGE_CASE_SETTINGS if warehouse == "awkward" else {}
    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(validate_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(outcomes, warehouse, name):
    if (name, warehouse) == ("recent_postings_enrichment", "empty"):
        assert isinstance(outcomes[name].exception(), DataQualityError)
    else:
        outcomes[name].result()
