"""Test that job results do not depend on executor-local state, which is lost on failure."""

import pytest

from martkit.jobs import get_equivalent_sql, history, ingest, people, streams
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        ingest.api_pages_load,
        history.scd2_job_history,
        people.org_hierarchy,
        streams.stream_daily_budget,
    ],
)
def test_results_are_correct_after_executor_loss(
    spark, awkward_dir, failing_executors, job
):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "8"}):
        assert_matches_sql(
            job(spark, awkward_dir), get_equivalent_sql(job), awkward_dir
        )
