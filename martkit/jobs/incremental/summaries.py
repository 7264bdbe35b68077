"""Materialised aggregates that are updated incrementally instead of rebuilt."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from martkit.functions.columns import is_true, all_not_null
from martkit.functions.dates import timestamp_ntz_literal
from martkit.functions.numbers import exact_sum, rounded_ratio
from martkit.jobs.common import SALARY_COLUMN, get_latest_per_job, posted_within
from martkit.operators.joins import union_with_label, lookup_join
from martkit.operators.merge import replace_range
from martkit.operators.timeseries import trailing_mean
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import AS_OF_DATE, read_table

_GROUP_COLUMNS = ("job_posted_date", "job_work_from_home")
_MEASURES = ("posting_count", "salary_count", "salary_sum")

ROLLING_DAYS = 30
REMOTE_PREMIUM = Decimal("1.2")


def summarise(feed: DataFrame, in_period: Column) -> DataFrame:
    """Aggregate the latest record per job into counts and sums, which unlike means are additive."""
    return (
        get_latest_per_job(feed, [*_GROUP_COLUMNS, SALARY_COLUMN])
        .where(in_period)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("posting_count"),
            count(SALARY_COLUMN).alias("salary_count"),
            exact_sum(SALARY_COLUMN).alias("salary_sum"),
        )
    )


def _is_covered_by_refresh(
    last_feed_id: int | None, loaded_before: str | None
) -> Column:
    """Return a predicate for feed rows within a refresh's watermark and optional load cutoff."""
    within_watermark = is_true(col("feed_id") <= lit(last_feed_id))
    if loaded_before is None:
        return within_watermark
    return within_watermark & (
        col("load_timestamp")
        < timestamp_ntz_literal(datetime.fromisoformat(loaded_before))
    )


def refresh_summary(
    summary: Table, feed: DataFrame, as_of: date, loaded_before: datetime | None = None
) -> None:
    """Incrementally refresh the summary of the 30 days before ``as_of`` from ``feed``.

    Only jobs with new rows are re-aggregated, from their full history: their previous contribution
    is retracted and their current one is added. The watermark is ``feed_id``, since load timestamps
    can tie or be out of order. Late-arriving rows below the watermark trigger a full rebuild.
    """
    in_period = posted_within(30, as_of)
    metadata = summary.notes()
    cursor = [
        feed.agg(F.max("feed_id")).first()[0],
        loaded_before and loaded_before.isoformat(),
    ]
    in_previous = _is_covered_by_refresh(*metadata.get("cursor", [None, None]))
    in_current = _is_covered_by_refresh(*cursor)
    previous_count, current_count = feed.agg(
        count_if(in_previous), count_if(in_current)
    ).first()
    if (metadata.get("as_of"), metadata.get("feed_rows")) == (
        as_of.isoformat(),
        previous_count,
    ):
        changed_job_ids = (
            feed.where(in_previous != in_current).select("job_id").distinct()
        )
        affected_df = lookup_join(feed, changed_job_ids, ["job_id"], "left_semi")
        additions = summary.read().unionByName(
            summarise(affected_df.where(in_current), in_period)
        )
        retractions = summarise(affected_df.where(in_previous), in_period)
        refreshed_df = (
            union_with_label("sign", {1: additions, -1: retractions})
            .groupBy(*_GROUP_COLUMNS)
            .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in _MEASURES))
            .where("posting_count > 0")
        )
    else:
        refreshed_df = summarise(feed.where(in_current), in_period)
    summary.overwrite(
        refreshed_df, as_of=as_of.isoformat(), cursor=cursor, feed_rows=current_count
    )


def compute_summary_means(summary: DataFrame) -> DataFrame:
    """Compute daily and whole-period mean salaries from the stored sums and counts."""
    window = Window.partitionBy("job_work_from_home")
    period_sum = F.sum("salary_sum").over(window)
    period_count = F.sum("salary_count").over(window)
    return summary.select(
        *_GROUP_COLUMNS,
        "posting_count",
        "salary_count",
        rounded_ratio("salary_sum", "salary_count", 2)
        .cast("double")
        .alias("avg_salary"),
        rounded_ratio(period_sum, period_count, 2)
        .cast("double")
        .alias("period_avg_salary"),
    )


def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    first_built: datetime = datetime(2024, 3, 25),
) -> DataFrame:
    """Build the daily dashboard summary as of ``first_built``, refresh it and return its means."""
    summary = TableStore(spark, out_dir).table("daily_summary")
    feed = read_table(spark, data_dir, "job_postings_feed")
    if not summary.exists():
        refresh_summary(summary, feed, as_of, first_built)
    refresh_summary(summary, feed, as_of)
    return compute_summary_means(summary.read())


def compute_rolling_mean(
    jobs: DataFrame, salary: Column, *, recalculated: bool
) -> DataFrame:
    """Return the 30-day rolling mean of ``salary`` for each title and posting date."""
    metric_input_df = jobs.withColumnRenamed("job_posted_date", "metric_date")
    rolling_means = trailing_mean(
        metric_input_df.where(all_not_null("job_title_short")),
        ["job_title_short"],
        "metric_date",
        salary,
        ROLLING_DAYS - 1,
        "rolling_30d_avg_salary",
    )
    return rolling_means.withColumn("recalculated", lit(recalculated))


def log_replay_correction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Recompute the stored rolling salary from ``since`` on, applying a premium for remote jobs.

    The replay looks back a full window before ``since``, so that its earliest dates are also
    correct. Older metric rows keep the values computed by the previous logic.
    """
    metric_table = TableStore(spark, out_dir).table("rolling_salary_metric")
    feed = read_table(spark, data_dir, "job_postings_feed")
    jobs = get_latest_per_job(feed, ["job_title_short", *_GROUP_COLUMNS, SALARY_COLUMN])
    salary = col(SALARY_COLUMN).cast("decimal(19,0)")
    existing_df = metric_table.create_if_missing(
        compute_rolling_mean(jobs, salary, recalculated=False)
    )
    corrected_salary = salary * when(
        col("job_work_from_home"), lit(REMOTE_PREMIUM)
    ).otherwise(1)
    replay_input_df = jobs.where(
        col("job_posted_date") > since - timedelta(days=ROLLING_DAYS)
    )
    replayed_df = compute_rolling_mean(
        replay_input_df, corrected_salary, recalculated=True
    )
    return metric_table.overwrite(
        replace_range(existing_df, replayed_df, "metric_date", since)
    )
