"""Test sketch error bounds against exact results, and model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date

import pandas as pd
import pytest

from martkit.jobs import estimates
from martkit.jobs.estimates import fill_model
from martkit.operators.sketches import heavy_hitters
from martkit.sources.warehouse import read_table
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_sample_data_dir,
    to_sorted_rows,
    run_sql,
    write_warehouse,
)

EXACT_REACH_SQL = """
    SELECT event_type, date_trunc('month', event_timestamp)::DATE AS month, count(*),
           count(DISTINCT candidate_id)
    FROM candidate_events WHERE candidate_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY event_type, ROLLUP (month)"""
EXACT_BREADTH_SQL = """
    SELECT job_title_short, [count(DISTINCT company_id), count(DISTINCT job_location)]
    FROM job_postings_fact GROUP BY ALL"""
SORTED_SALARIES_SQL = """
    SELECT job_title_short, list(salary_year_avg ORDER BY salary_year_avg)
    FROM job_postings_fact WHERE salary_year_avg IS NOT NULL GROUP BY ALL"""
BASELINES_SQL = """
    WITH usable AS (
        SELECT *, if(salary_year_avg BETWEEN 20000 AND 500000, salary_year_avg, NULL) AS pay,
               if(job_posted_date < DATE '2024-01-01', pay, NULL) AS past_pay
        FROM job_postings_fact
    )
    SELECT job_id, pay AS actual_salary,
           coalesce(median(past_pay) OVER (PARTITION BY job_title_short), median(past_pay) OVER ())
               AS baseline_salary
    FROM usable QUALIFY job_posted_date >= DATE '2024-01-01'"""
LABELS_SQL = """
    SELECT job_id, EXISTS (
        FROM candidate_events e
        WHERE e.job_id = p.job_id AND event_type = 'hire'
          AND event_timestamp::DATE BETWEEN job_posted_date AND job_posted_date + 30
    ) AS filled_quickly
    FROM job_postings_fact p
    WHERE job_posted_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-29'"""


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir) -> str:
    return (
        awkward_dir
        if request.param == "awkward"
        else get_sample_data_dir(request.param)
    )


def test_approx_candidate_reach_is_within_tolerance(spark, data_dir):
    exact = to_sorted_rows(run_sql(EXACT_REACH_SQL, data_dir))
    approx = to_sorted_rows(estimates.approx_candidate_reach(spark, data_dir))
    for (*exact_group, exact_count), (*approx_group, estimate) in zip(
        exact, approx, strict=True
    ):
        assert exact_group == approx_group and estimate == pytest.approx(
            exact_count, rel=0.04
        )


def test_approx_market_breadth_is_within_tolerance(spark, data_dir):
    exact_counts = dict(to_sorted_rows(run_sql(EXACT_BREADTH_SQL, data_dir)))
    for title, _, *approx_counts in estimates.approx_market_breadth(
        spark, data_dir
    ).collect():
        assert approx_counts == pytest.approx(exact_counts.pop(title), rel=0.06, abs=2)
    assert not exact_counts


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    salaries_by_title = dict(to_sorted_rows(run_sql(SORTED_SALARIES_SQL, data_dir)))
    quantiles = estimates.approx_salary_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(salaries_by_title)
    for title, percentile, count, salary in quantiles:
        salaries = salaries_by_title[title]
        min_rank = bisect_left(salaries, salary) + 1
        max_rank = bisect_right(salaries, salary)
        tolerance = 0.002 * count + 1
        assert count == len(salaries) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize("column", ["job_id", "candidate_id"])
def test_finds_all_heavy_hitters(spark, data_dir, column):
    events_df = read_table(spark, data_dir, "candidate_events")
    exact_counts = dict(
        events_df.select(column).dropna().groupBy(column).count().collect()
    )
    total = sum(exact_counts.values())
    hitters_df = estimates.event_heavy_hitters(spark, data_dir).where(
        f"key_column = '{column}'"
    )
    for _, value, estimate, total_rows in hitters_df.collect():
        exact_count = exact_counts.pop(value)
        assert total_rows == total and exact_count >= 0.0005 * total
        assert abs(estimate - exact_count) <= 0.00025 * total
    assert max(exact_counts.values(), default=0) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id % 990 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id END AS x"
    )
    ((_, value, estimate, _),) = heavy_hitters(df, ["x"], 0.001).collect()
    assert value == -1 and abs(estimate - 2021) <= 500


def test_salary_model_outperforms_title_median_baseline(spark):
    data_dir = get_sample_data_dir("sf0.1")
    predictions_df = estimates.salary_prediction(spark, data_dir)
    assert_matches_sql(predictions_df.drop("predicted_salary"), BASELINES_SQL, data_dir)
    model_mae, baseline_mae = predictions_df.selectExpr(
        "avg(abs(predicted_salary - actual_salary))",
        "avg(abs(baseline_salary - actual_salary))",
    ).first()
    assert model_mae < 0.9 * baseline_mae


def test_salary_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path):
    rows = EdgeCaseDataGenerator(seed=1).tables()["job_postings_fact"]
    for posting in rows:
        if (posting["job_posted_date"] or date.min).year >= 2024:
            posting["salary_year_avg"] = 499_999
    original_df = estimates.salary_prediction(spark, awkward_dir)
    edited_df = estimates.salary_prediction(
        spark, write_warehouse(tmp_path, job_postings_fact=rows)
    )
    assert_matches_sql(original_df.drop("predicted_salary"), BASELINES_SQL, awkward_dir)
    assert_same_rows(edited_df.drop("actual_salary"), original_df.drop("actual_salary"))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_fill_model_auc_exceeds_remote_flag_baseline(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scored_df = estimates.quick_fill_prediction(spark, data_dir)
    assert_matches_sql(scored_df.drop("fill_probability"), LABELS_SQL, data_dir)
    postings_df = read_table(spark, data_dir, "job_postings_fact")
    remote_flags_df = postings_df.selectExpr(
        "job_id", "job_work_from_home IS TRUE AS remote"
    )
    holdout_pdf = scored_df.join(remote_flags_df, "job_id").toPandas()
    model_auc = roc_auc(holdout_pdf.fill_probability, holdout_pdf.filled_quickly)
    assert model_auc > roc_auc(holdout_pdf.remote, holdout_pdf.filled_quickly)


def test_fill_features_are_point_in_time_correct(spark, awkward_dir):
    postings_df = read_table(spark, awkward_dir, "job_postings_fact")
    past_df = postings_df.where("job_posted_date <= DATE '2024-03-15'")
    assert_same_rows(
        fill_model.with_features(past_df, postings_df),
        fill_model.with_features(past_df, past_df),
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    rows = [
        {"job_id": 1, "job_title_short": "Analyst", "job_posted_date": date(2024, 1, 2)}
    ]
    data_dir = write_warehouse(tmp_path, job_postings_fact=rows)
    assert estimates.salary_prediction(spark, data_dir).isEmpty()
    assert_same_rows(
        estimates.quick_fill_prediction(spark, data_dir), [(1, False, 0.5)]
    )
