"""Per-job event frequency estimates for any date range, computed from stored daily sketches."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from martkit.operators.count_min import CountMinSketch
from martkit.operators.joins import union_with_label
from martkit.operators.sketches import heavy_hitters
from martkit.plans.lineage import materialise
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import AS_OF_DATE, read_table
from martkit.streaming.running import run_available_now
from martkit.streaming.sinks import for_each_batch
from martkit.streaming.sources import FILES_PER_BATCH, table_stream

RELATIVE_ERROR = 0.0005
CONFIDENCE = 0.999
# The lowest share threshold at which a heavy hitter query still finds every qualifying job.
HEAVY_HITTER_MIN_SHARE = 0.005
PERIODS = {
    "week": "7 days",
    "month": "1 month",
    "quarter": "3 months",
    "year": "1 year",
}


class DailyFrequencySketches:
    """Persisted daily Count-Min sketches of event counts by ``job_id``.

    A sketch cannot enumerate its keys, so each day's heavy hitters are stored alongside it. A job
    with a given share of a range has at least that share of one day's batch, so it is among them.

    The first batch derives the sketch dimensions from ``error`` and saves them as table metadata.
    """

    def __init__(self, store: TableStore, error: float = RELATIVE_ERROR) -> None:
        self._table = store.table("daily_event_frequencies")
        self._leaders = store.table("daily_event_leaders")
        stored_shape = self._table.notes().get("shape")
        self.shape = (
            CountMinSketch(**stored_shape)
            if stored_shape
            else CountMinSketch.within(error, CONFIDENCE)
        )

    def add(self, events: DataFrame, load_no: int) -> None:
        """Append sketches for a batch of events, unless this or a later ``load_no`` is stored.

        Writes are append-only. Late-arriving events get a separate sketch, which is merged with
        the day's other sketches at query time.
        """
        if load_no <= self._table.notes().get("load_no", -1):
            return
        dated_events = events.selectExpr(
            "job_id", "date(event_timestamp) AS event_date"
        ).dropna()
        daily_heavy_hitters = heavy_hitters(
            dated_events, ["job_id"], HEAVY_HITTER_MIN_SHARE, ["event_date"]
        )
        # Write the heavy hitters first, since duplicates from a retry are harmless there.
        self._leaders.append(
            daily_heavy_hitters.selectExpr("event_date", "key_value AS job_id")
        )
        sketches = self.shape.sketch(dated_events, "job_id", ["event_date"])
        # Sort by date so that lookups can skip files outside their date range.
        sorted_sketches = sketches.orderBy("event_date", "counter")
        self._table.append(sorted_sketches, shape=asdict(self.shape), load_no=load_no)

    def catch_up(self, events: DataFrame) -> None:
        """Process the files that have arrived in the event stream since the last call."""
        projected_events = events.select("job_id", "event_timestamp")
        run_available_now(
            events.sparkSession,
            [for_each_batch(projected_events, self._table, self.add)],
        )

    def estimate(
        self, jobs: DataFrame, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Add each job's ``approx_events`` and the total ``range_events`` for the date range."""
        estimates = self.shape.look_up(
            _read_date_range(self._table, first, last), jobs, "job_id"
        )
        return estimates.withColumnsRenamed(
            {"estimate": "approx_events", "total": "range_events"}
        )

    def busiest(
        self, share: float, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Return estimates for all jobs with more than ``share`` of the events in the date range.

        Jobs below the threshold by less than the sketch error may appear as false positives.
        """
        if share < HEAVY_HITTER_MIN_SHARE:
            raise ValueError(
                f"only jobs with at least {HEAVY_HITTER_MIN_SHARE} of the events were stored"
            )
        candidate_jobs = (
            _read_date_range(self._leaders, first, last).select("job_id").distinct()
        )
        is_heavy_hitter = col("approx_events") > share * col("range_events")
        return self.estimate(candidate_jobs, first, last).where(is_heavy_hitter)

    def concentration(self, period: str) -> DataFrame:
        """Estimate each non-empty period's self-join size and similarity to the previous period."""
        if period not in PERIODS:
            raise ValueError(f"the period must be one of {', '.join(PERIODS)}")
        keys = ["period_start"]
        daily_sketches = self._table.read().withColumn(
            "period_start", trunc("event_date", period)
        )
        current = materialise(self.shape.merge(daily_sketches, keys))
        next_start = expr(f"date(period_start + INTERVAL {PERIODS[period]})")
        previous = current.withColumn("period_start", next_start)
        self_join_pairs = self.shape.join_size(current, current, keys)
        previous_pairs = self_join_pairs.select(next_start, "pairs").toDF(
            *keys, "previous_pairs"
        )
        shared_pairs = self.shape.join_size(current, previous, keys).toDF(
            *keys, "shared_pairs"
        )
        cosine = (
            "double(coalesce(shared_pairs, 0)) / sqrt(pairs) / sqrt(previous_pairs)"
        )
        return (
            self.shape.totals(current, keys)
            .join(self_join_pairs, keys)
            .join(previous_pairs, keys, "left")
            .join(shared_pairs, keys, "left")
            .selectExpr(
                *(*keys, "total AS events", "pairs AS approx_pairs"),
                "pow(total, 2) / double(pairs) AS effective_jobs",
                f"if({cosine} > 1, 1, {cosine}) AS similarity_to_previous",
            )
        )


def _read_date_range(table: Table, first: date, last: date) -> DataFrame:
    return table.read().where(f"event_date BETWEEN DATE '{first}' AND DATE '{last}'")


def _get_date_ranges(as_of: date, since: date | None) -> dict[str, tuple[date, date]]:
    if since:
        return {f"since {since}": (since, as_of)}
    return {
        "week": (as_of - timedelta(days=6), as_of),
        "quarter": (date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1), as_of),
        "all": (date.min, date.max),
    }


def stored_event_frequencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    since: date | None = None,
    job_ids: Sequence[int] = (),
    error: float = RELATIVE_ERROR,
) -> DataFrame:
    """Update the daily frequency sketches with new events and estimate event counts per job.

    Reports the week and the quarter up to ``as_of`` plus all time, or a single range if ``since``
    is set. ``job_ids`` defaults to every job in the fact table. Estimates never undercount and,
    with 99.9% confidence, overcount by at most ``error`` times the range's total events.
    """
    frequencies = DailyFrequencySketches(TableStore(spark, out_dir), error)
    frequencies.catch_up(
        table_stream(spark, data_dir, "candidate_events", FILES_PER_BATCH)
    )
    if job_ids:
        jobs = create_literal_df(spark, zip(job_ids), "job_id bigint")
    else:
        jobs = read_table(spark, data_dir, "job_postings_fact").select("job_id")
    ranges = _get_date_ranges(as_of, since)
    estimates = {
        name: frequencies.estimate(jobs, *bounds) for name, bounds in ranges.items()
    }
    return union_with_label("range_name", estimates)


def stored_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    since: date | None = None,
    share: float = HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """List the jobs with more than ``share`` of a range's events, using the stored daily sketches.

    Sketches, ranges and columns match ``stored_event_frequencies``. There are no false negatives,
    even for jobs missing from the fact table. Only events that are new since the last run are read.
    """
    frequencies = DailyFrequencySketches(TableStore(spark, out_dir))
    frequencies.catch_up(
        table_stream(spark, data_dir, "candidate_events", FILES_PER_BATCH)
    )
    ranges = _get_date_ranges(as_of, since)
    heavy_hitters_by_range = {
        name: frequencies.busiest(share, *bounds) for name, bounds in ranges.items()
    }
    return union_with_label("range_name", heavy_hitters_by_range)


def stored_event_concentration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    period: str = "week",
) -> DataFrame:
    """Track event skew across jobs and its drift between periods, using the stored sketches.

    ``approx_pairs`` is an upper bound on the size of a self-join of a period's events on job, which
    reveals skew before such a join runs. ``effective_jobs`` is the number of jobs with equal event
    counts that would produce as many pairs. ``similarity_to_previous`` is the cosine similarity of
    the per-job counts to those of the previous period, or null if that period had no events.
    """
    frequencies = DailyFrequencySketches(TableStore(spark, out_dir))
    frequencies.catch_up(
        table_stream(spark, data_dir, "candidate_events", FILES_PER_BATCH)
    )
    return frequencies.concentration(period)
