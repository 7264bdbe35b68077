"""Tests for the k-anonymity report. All postings are synthetic."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import count

from martkit.jobs import privacy
from martkit.jobs.privacy.anonymity import (
    QUASI_IDENTIFIERS,
    measure_k_anonymity_by_subset,
)
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from tests.support import assert_same_rows, write_warehouse

GROUP_COUNT = 6000


def make_edge_case_postings() -> list[dict]:
    """Return postings with nulls, spelling variants, skewed values, and null or duplicate IDs."""
    rng = Random(1)
    choices = (
        ["A", "a", "A ", "", None],
        [None, None, 0, 1, 2],
        ["Remote"] * 15 + [None, *"bcdefghijklmnopqrstuvwxyz"],
        [None] * 15 + [date(2024, 1, day) for day in range(1, 31)],
    )
    postings = [
        dict(
            zip(QUASI_IDENTIFIERS, map(rng.choice, choices), strict=True), job_id=job_id
        )
        for job_id in [*range(150), *range(20), *[None] * 10]
    ]
    return postings + postings[:10] + [{"job_id": job_id} for job_id in range(200, 212)]


def build_expected_report(
    postings: list[dict], columns: tuple[str, ...], k: int
) -> list[tuple]:
    report = []
    for subset_size in range(1, len(columns) + 1):
        for subset in combinations(columns, subset_size):
            group_sizes = list(
                Counter(tuple(map(row.get, subset)) for row in postings).values()
            )
            at_risk_count = sum(size for size in group_sizes if size < k)
            min_group_size = min(group_sizes, default=None)
            report.append(
                (
                    ",".join(subset),
                    len(group_sizes),
                    min_group_size,
                    group_sizes.count(1),
                    at_risk_count,
                )
            )
    return report


def measure_shuffle_rows(spark, action) -> list[list[int]]:
    """Run ``action`` and return the number of shuffle records read by each task of each stage."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    rows_by_stage = []
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        tasks = sc.statusStore().taskList(stage_id, 0, 1000)
        task_metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        rows_by_stage.append(
            [metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics]
        )
    return rows_by_stage


@pytest.mark.parametrize(
    "postings", [make_edge_case_postings(), []], ids=["odd", "none"]
)
def test_report_matches_reference_implementation(spark, tmp_path, any_skew, postings):
    data_dir = write_warehouse(tmp_path, job_postings_fact=postings)
    report_df = privacy.reidentification_risk(spark, data_dir)
    assert_same_rows(report_df, build_expected_report(postings, QUASI_IDENTIFIERS, 5))


@pytest.mark.parametrize("length", [1, 2, 3])
def test_k_anonymity_supports_any_number_of_columns(spark, length):
    df = spark.range(50).selectExpr(
        "id % 2 AS a", "nullif(id % 7, 0) AS b", "id % 9 AS c"
    )
    columns = tuple(df.columns[:length])
    groups_df = df.groupBy(*columns).agg(count("*").alias("group_size"))
    expected = build_expected_report([row.asDict() for row in df.collect()], columns, 5)
    assert_same_rows(measure_k_anonymity_by_subset(groups_df, columns, 5), expected)


def test_groups_are_not_shuffled_once_per_subset(spark):
    groups_df = spark.range(GROUP_COUNT).selectExpr(
        "id % 5 AS a",
        "id % 7 AS b",
        "id % 1999 AS c",
        "id % 2003 AS d",
        "1L AS group_size",
    )
    rows_by_stage = measure_shuffle_rows(
        spark, measure_k_anonymity_by_subset(groups_df, list("abcd"), 5).collect
    )
    assert sum(map(sum, rows_by_stage)) < 2.5 * GROUP_COUNT


def test_hot_key_is_distributed_across_tasks(spark):
    skewed_expr = "if(id % 3 = 0, NULL, id)"
    groups_df = spark.range(GROUP_COUNT).selectExpr(
        "id % 5 AS a",
        "id % 7 AS b",
        f"{skewed_expr} AS c",
        "id AS d",
        "1L AS group_size",
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "200"}):
        report_df = measure_k_anonymity_by_subset(groups_df, list("abcd"), 5)
    rows_by_stage = measure_shuffle_rows(spark, report_df.collect)
    assert (
        max(row_count for stage in rows_by_stage for row_count in stage)
        < GROUP_COUNT / 4
    )
