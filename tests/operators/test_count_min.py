from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from martkit.jobs.estimates import (
    stored_event_concentration,
    stored_event_frequencies,
    stored_heavy_hitters,
)
from martkit.jobs.estimates.frequencies import (
    RELATIVE_ERROR,
    HEAVY_HITTER_MIN_SHARE,
    DailyFrequencySketches,
)
from martkit.operators import count_min
from martkit.operators.count_min import CountMinSketch
from martkit.sources.schemas import create_literal_df
from martkit.sources.warehouse import read_table
from tests.support import (
    add_file,
    assert_same_rows,
    get_sample_data_dir,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize("max_broadcast", [count_min.MAX_BROADCAST_COUNTERS, 0])
def test_sketch_with_collisions_overestimates_within_error_bound(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(count_min, "MAX_BROADCAST_COUNTERS", max_broadcast)
    df = spark.range(60_000).selectExpr(
        "id % 5 AS day", "if(id % 3 = 0, 0, id % 9001) AS key"
    )
    cms = CountMinSketch.within(0.01, 0.99)
    exact_counts = dict(df.groupBy("key").count().collect())
    daily_sketches_df = cms.sketch(df, "key", ["day"])
    assert daily_sketches_df.count() <= 5 * cms.width * cms.depth
    assert_same_rows(cms.merge(daily_sketches_df), cms.sketch(df, "key"))
    lookup_keys_df = create_literal_df(
        spark, zip([*exact_counts, -1, None]), "key bigint"
    )
    estimates = cms.look_up(daily_sketches_df, lookup_keys_df, "key").collect()
    errors = [row.estimate - exact_counts.get(row.key, 0) for row in estimates]
    assert {row.total for row in estimates} == {60_000} and min(errors) == 0 < max(
        errors
    )
    assert sum(error > 600 for error in errors) <= 0.01 * len(errors)


def test_new_days_and_late_events_are_appended_without_rewriting_files(
    spark, tmp_path, store
):
    def ingest_events(*days):
        events = [
            {"job_id": 1, "event_timestamp": datetime(2024, 3, day)} for day in days
        ]
        data_dir = add_file(tmp_path, "candidate_events", [*events, {"job_id": 1}])
        return stored_event_frequencies(spark, data_dir, store.root, job_ids=[1, 2])

    initial_files = set(ingest_events(24, 25).inputFiles())
    estimates_df = ingest_events(25, 31)
    assert initial_files < set(estimates_df.inputFiles())
    totals = {"week": 3, "quarter": 4, "all": 4}
    expected = [
        (period, job_id, n * (job_id == 1), n)
        for period, n in totals.items()
        for job_id in (1, 2)
    ]
    assert_same_rows(estimates_df, expected)

    sketches = DailyFrequencySketches(store, error=0.5)
    jobs_df = create_literal_df(spark, [(1,)], "job_id bigint")
    sketches.add(read_table(spark, str(tmp_path), "candidate_events"), load_no=1)
    assert_same_rows(
        sketches.estimate(jobs_df, date(2024, 3, 25), date(2024, 3, 25)), [(1, 2, 2)]
    )
    assert_same_rows(sketches.estimate(jobs_df, last=date(2020, 1, 1)), [(1, 0, 0)])


def test_sample_data_estimates_are_accurate_without_scanning_events(spark):
    data_dir = get_sample_data_dir("sf0.1")
    estimates_df = stored_event_frequencies(spark, data_dir)
    assert "candidate_events" not in get_physical_plan(estimates_df)
    events = run_sql(
        "SELECT job_id, event_timestamp::DATE FROM candidate_events", data_dir
    )
    events = to_sorted_rows(events.drop_null())
    (job_ids,) = (
        run_sql("SELECT job_id FROM job_postings_fact", data_dir).to_pydict().values()
    )
    last_day = date(2024, 3, 31)
    estimate_rows = to_sorted_rows(estimates_df)
    date_ranges = {
        "week": (date(2024, 3, 25), last_day),
        "quarter": (date(2024, 1, 1), last_day),
    }
    for period, (start, end) in (date_ranges | {"all": (date.min, date.max)}).items():
        exact_counts = Counter(job_id for job_id, day in events if start <= day <= end)
        by_job = {
            job_id: (estimate, total)
            for label, job_id, estimate, total in estimate_rows
            if label == period
        }
        assert sorted(by_job) == sorted(job_ids)
        assert all(
            exact_counts[job_id] <= n <= total == exact_counts.total()
            for job_id, (n, total) in by_job.items()
        )
        num_accurate = sum(
            n - exact_counts[job_id] <= RELATIVE_ERROR * total
            for job_id, (n, total) in by_job.items()
        )
        assert num_accurate >= 0.99 * len(job_ids)


def test_heavy_hitters_by_date_range_across_two_loads(spark, store):
    job_id_expr = """CASE WHEN id % 3 = 0 THEN 0 WHEN id % 101 = 1 THEN -1
        WHEN id < 2000 AND id % 7 = 0 THEN -2 ELSE id END AS job_id"""
    timestamp_expr = (
        "make_timestamp_ntz(2024, 3, 1 + int(id div 6000), 0, 0, 0) AS event_timestamp"
    )
    events_df = spark.range(60_000).selectExpr("id", job_id_expr, timestamp_expr)
    sketches = DailyFrequencySketches(store)
    for load_no in (0, 1, 1):
        sketches.add(events_df.where(f"id % 2 = {load_no}"), load_no)

    def get_heavy_hitters(min_share, *date_range):
        return sorted(
            row.job_id for row in sketches.busiest(min_share, *date_range).collect()
        )

    assert get_heavy_hitters(0.005) == [-1, 0]
    assert get_heavy_hitters(0.005, date(2024, 3, 1), date(2024, 3, 2)) == [-2, -1, 0]
    assert get_heavy_hitters(0.5) == get_heavy_hitters(0.005, date(2025, 1, 1)) == []
    with pytest.raises(ValueError, match="at least"):
        sketches.busiest(0.004)


def test_sample_data_heavy_hitters_have_no_false_negatives(spark):
    data_dir = get_sample_data_dir("sf0.01")
    since = date(2024, 3, 28)
    heavy_hitters_df = stored_heavy_hitters(spark, data_dir, since=since)
    assert "candidate_events" not in get_physical_plan(heavy_hitters_df)
    events = run_sql(
        "SELECT job_id, event_timestamp::DATE FROM candidate_events", data_dir
    )
    event_rows = to_sorted_rows(events.drop_null())
    exact_counts = Counter(
        job_id for job_id, day in event_rows if since <= day <= date(2024, 3, 31)
    )

    def get_jobs_above(share):
        return {
            job_id
            for job_id, count in exact_counts.items()
            if count > share * exact_counts.total()
        }

    actual = {row.job_id for row in heavy_hitters_df.collect()}
    assert len(actual) > 1 and get_jobs_above(
        HEAVY_HITTER_MIN_SHARE
    ) <= actual <= get_jobs_above(HEAVY_HITTER_MIN_SHARE - RELATIVE_ERROR)


def compute_join_size(left_counts, right_counts):
    return sum(count * right_counts[key] for key, count in left_counts.items())


def test_join_size_overestimates_within_error_bound(spark):
    cms = CountMinSketch.within(0.01, 0.99)
    left_keys = [n % 701 if n % 3 else 0 for n in range(6000)]
    right_keys = [n % 1103 for n in range(4000)]
    sketches = (
        cms.sketch(create_literal_df(spark, zip([*keys, None]), "key bigint"), "key")
        for keys in (left_keys, right_keys)
    )
    error = cms.join_size(*sketches).first().pairs - compute_join_size(
        Counter(left_keys), Counter(right_keys)
    )
    assert 0 < error <= 6000 * 4000 // 100


def test_join_size_can_be_zero_or_exceed_64_bits(spark):
    def create_sketch_df(*counters):
        rows = [(counter, 10**12) for counter in counters]
        return create_literal_df(spark, rows, "counter int, count bigint")

    cms = CountMinSketch(width=2, depth=2)
    right_dfs = [create_sketch_df(0, 2), create_sketch_df(0, 3), create_sketch_df()]
    sizes = [
        cms.join_size(create_sketch_df(0, 2), right_df).first().pairs
        for right_df in right_dfs
    ]
    assert sizes == [10**24, 0, 0]


def test_concentration_compares_only_consecutive_periods(spark, store):
    jobs_by_month = {1: [1, 1, 2, 2], 2: [1, 2], 3: [3, None], 5: [3]}
    rows = [
        (job_id, datetime(2024, month, 9))
        for month, job_ids in jobs_by_month.items()
        for job_id in job_ids
    ]
    sketches = DailyFrequencySketches(store)
    sketches.add(
        create_literal_df(spark, rows, "job_id bigint, event_timestamp timestamp_ntz"),
        0,
    )
    expected = [
        (1, 4, 8, 2.0, None),
        (2, 2, 2, 2.0, 1.0),
        (3, 1, 1, 1.0, 0.0),
        (5, 1, 1, 1.0, None),
    ]
    expected = [(date(2024, month, 1), *metrics) for month, *metrics in expected]
    assert_same_rows(sketches.concentration("month"), expected)
    with pytest.raises(ValueError, match="one of week"):
        sketches.concentration("fortnight")


def test_sample_data_concentration_is_within_error_bound(spark):
    data_dir = get_sample_data_dir("sf0.01")
    weekly_counts = defaultdict(Counter)
    actual = stored_event_concentration(spark, data_dir)
    assert "candidate_events" not in get_physical_plan(actual)
    events = run_sql(
        "SELECT job_id, event_timestamp::DATE FROM candidate_events", data_dir
    )
    for job_id, day in to_sorted_rows(events.drop_null()):
        weekly_counts[day - timedelta(day.weekday())][job_id] += 1
    actual = to_sorted_rows(actual)
    assert sorted(week for week, *_ in actual) == sorted(weekly_counts)
    for week, total, pairs, _, similarity in actual:
        current = weekly_counts[week]
        previous = weekly_counts.get(week - timedelta(7))
        assert (
            total == current.total()
            and 0
            <= pairs - compute_join_size(current, current)
            <= RELATIVE_ERROR * total**2
        )
        if previous:
            cosine = (
                compute_join_size(current, previous)
                / (
                    compute_join_size(current, current)
                    * compute_join_size(previous, previous)
                )
                ** 0.5
            )
            assert similarity == pytest.approx(cosine, abs=0.02)
