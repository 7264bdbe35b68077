"""Windowed salary aggregations over the postings feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, to_date

from martkit.functions.columns import all_not_null
from martkit.functions.dates import start_of_day, timestamp_ntz_literal
from martkit.functions.numbers import exact_sum, rounded_ratio
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.joins import union_with_label
from martkit.operators.merge import (
    KeyedTable,
    partition_by_hash,
    partition_by_period,
    join_old_and_new,
)
from martkit.operators.quantiles import describe_distribution
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import AS_OF_DATE, read_table
from martkit.streaming.event_time import LatenessPolicy, time_window
from martkit.streaming.running import StreamingFlow, run_available_now
from martkit.streaming.sinks import (
    LAST_BATCH_COLUMN,
    merge_batch,
    for_each_batch,
    read_parquet_sink,
    to_parquet_sink,
    upsert_into,
)
from martkit.streaming.sources import FILES_PER_BATCH, table_stream
from martkit.streaming.windows import session_totals, window_totals

HOUR, DAY = timedelta(hours=1), timedelta(days=1)

# Window size and slide interval for each kind of window.
TITLE_WINDOWS = {"hour": (HOUR, HOUR), "week": (7 * DAY, DAY)}
SESSION_GAP = 6 * HOUR
LAST_HOUR_LATENESS = LatenessPolicy(
    "event_time", "load_timestamp", timedelta(minutes=15)
)
BUDGET_LATENESS = LatenessPolicy("event_time", "load_timestamp", 3 * HOUR)

_FEED_TABLE = "job_postings_feed"
_MEAN_SALARY_EXPR = "try_divide(double(salary_sum), salary_count) AS avg_salary"


def aggregate_title_windows(
    feed: DataFrame, size: timedelta, slide: timedelta
) -> DataFrame:
    """Aggregate postings by window and title, with no watermark so late rows are never dropped."""
    return (
        feed.groupBy(time_window("event_time", size, slide), "job_title_short")
        .agg(count("*").alias("posting_count"), avg(SALARY_COLUMN).alias("avg_salary"))
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def stream_title_salary_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream mean salary per title over hourly windows and seven-day windows that slide daily."""
    store = TableStore(spark, out_dir)
    feed = table_stream(spark, data_dir, _FEED_TABLE, max_files)
    keys = ["window_start", "job_title_short"]
    partitioning = partition_by_period("window_start", days=28)
    windows = {
        kind: aggregate_title_windows(feed, *window_spec)
        for kind, window_spec in TITLE_WINDOWS.items()
    }
    tables = {
        kind: KeyedTable(store, f"title_salary_by_{kind}", partitioning)
        for kind in windows
    }
    run_available_now(
        spark, [upsert_into(windows[kind], tables[kind], keys) for kind in windows]
    )
    return union_with_label(
        "window_kind", {kind: table.read() for kind, table in tables.items()}
    )


def last_hour_by_location(feed: DataFrame, table: KeyedTable) -> StreamingFlow:
    """Aggregate on-time rows with a salary by location, in one-hour windows sliding every five minutes."""
    location_expr = "if(job_work_from_home, 'Remote', job_location) AS location"
    return window_totals(
        feed.where(all_not_null(SALARY_COLUMN)).selectExpr(
            location_expr, SALARY_COLUMN, "event_time", "load_timestamp"
        ),
        table,
        ["location"],
        {"posting_count": count("*"), "salary_sum": exact_sum(SALARY_COLUMN)},
        lateness=LAST_HOUR_LATENESS,
        size=HOUR,
        slide=timedelta(minutes=5),
    )


def stream_last_hour_by_location(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the last hour's mean salary by location, accepting rows up to 15 minutes late.

    The table also includes open windows. A window's state is evicted once it can no longer change.
    """
    table = KeyedTable(
        TableStore(spark, out_dir),
        "last_hour_by_location",
        partition_by_period("window_end"),
    )
    run_available_now(
        spark,
        [
            last_hour_by_location(
                table_stream(spark, data_dir, _FEED_TABLE, max_files), table
            )
        ],
    )
    avg_salary = rounded_ratio("salary_sum", "posting_count", 2).cast("double")
    return table.read().select(
        "window_end", "location", "posting_count", avg_salary.alias("avg_salary")
    )


def location_sessions(feed: DataFrame, table: KeyedTable) -> StreamingFlow:
    """Merge each micro-batch into the stored session windows that it overlaps or extends."""
    measures = {
        "postings_in_session": lit(1).cast("bigint"),
        "salary_count": isnotnull(SALARY_COLUMN).cast("bigint"),
        "salary_sum": col(SALARY_COLUMN).cast("decimal(38,0)"),
    }
    postings_with_location = feed.where(all_not_null("job_location"))
    return session_totals(
        postings_with_location,
        table,
        ["job_location"],
        measures,
        time="event_time",
        gap=SESSION_GAP,
    )


def stream_location_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Group streamed postings into session windows per location, with a six-hour inactivity gap."""
    table = KeyedTable(
        TableStore(spark, out_dir),
        "location_sessions",
        partition_by_period("session_end"),
    )
    run_available_now(
        spark,
        [
            location_sessions(
                table_stream(spark, data_dir, _FEED_TABLE, max_files), table
            )
        ],
    )
    return table.read().selectExpr(
        "job_location",
        "session_start",
        "session_end",
        "postings_in_session",
        _MEAN_SALARY_EXPR,
    )


def daily_budget(feed: DataFrame, table: KeyedTable) -> StreamingFlow:
    """Aggregate on-time rows by day and location."""
    postings = feed.select(
        "job_location", SALARY_COLUMN, "event_time", "load_timestamp"
    )
    aggregations = {
        "posting_count": count("*"),
        "total_salary_budget": F.sum(SALARY_COLUMN),
    }
    return window_totals(
        postings,
        table,
        ["job_location"],
        aggregations,
        lateness=BUDGET_LATENESS,
        size=DAY,
    )


def stream_daily_budget(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream daily salary totals per location, routing late rows to a corrections table.

    A row is late if it is delayed by over three hours. Totals are updated with every batch until
    their daily window closes. Returns the on-time totals joined with the totals of the late rows.
    """
    store = TableStore(spark, out_dir)
    feed = table_stream(spark, data_dir, _FEED_TABLE, max_files)
    feed = feed.select(
        "feed_id",
        "job_id",
        "job_location",
        SALARY_COLUMN,
        "event_time",
        "load_timestamp",
    )
    totals_table = KeyedTable(
        store, "daily_budget", partition_by_period("window_start")
    )
    keys = ["window_day", "job_location"]
    corrections_path = store.path("daily_budget_corrections")
    late_rows = BUDGET_LATENESS.late(feed)
    run_available_now(
        spark,
        [
            daily_budget(feed, totals_table),
            to_parquet_sink(late_rows, corrections_path),
        ],
    )
    late_totals = (
        read_parquet_sink(late_rows, corrections_path)
        .groupBy(to_date("event_time").alias("window_day"), "job_location")
        .agg(count("*").alias("late_count"), F.sum(SALARY_COLUMN).alias("late_salary"))
    )
    measures = [
        "old.posting_count",
        "old.total_salary_budget",
        "new.late_count",
        "new.late_salary",
    ]
    on_time_totals = totals_table.read().withColumn(
        "window_day", to_date("window_start")
    )
    joined = join_old_and_new(on_time_totals, late_totals, keys).select(
        *keys, *measures
    )
    return joined.fillna({"posting_count": 0, "late_count": 0})


def update_industry_totals(
    feed: DataFrame, companies: DataFrame, table: KeyedTable
) -> StreamingFlow:
    """Add each micro-batch to the totals by industry and title, dropping unknown companies.

    Each batch is pre-aggregated by company, so a dominant company does not skew the join.
    """
    industries = companies.select("company_id", "company_industry")
    sum_columns = ("posting_count", "salary_count", "salary_sum")

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("company_industry", "job_title_short")
            .agg(
                *(F.sum(name).alias(name) for name in sum_columns),
                *(
                    F.max(name).alias(name)
                    for name in ("max_salary", LAST_BATCH_COLUMN)
                ),
            )
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        company_totals = batch.groupBy("company_id", "job_title_short").agg(
            count("*").alias("posting_count"),
            count(SALARY_COLUMN).alias("salary_count"),
            exact_sum(SALARY_COLUMN).alias("salary_sum"),
            F.max(SALARY_COLUMN).alias("max_salary"),
        )
        increments = company_totals.join(industries, "company_id").drop("company_id")
        merge_batch(table, increments, batch_id, merge_totals)

    return for_each_batch(
        feed.select("company_id", "job_title_short", SALARY_COLUMN), table, write_batch
    )


def stream_industry_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain running totals by industry and title for a dashboard, handling skew by company.

    Each stored row records the batch that last updated it, so consumers can read incrementally.
    """
    feed = table_stream(spark, data_dir, _FEED_TABLE, max_files)
    partitioning = partition_by_hash("company_industry", parts=4)
    dashboard = KeyedTable(
        TableStore(spark, out_dir), "industry_dashboard", partitioning
    )
    run_available_now(
        spark,
        [
            update_industry_totals(
                feed, read_table(spark, data_dir, "company_dim"), dashboard
            )
        ],
    )
    return dashboard.read().selectExpr(
        "company_industry",
        "job_title_short",
        "posting_count",
        _MEAN_SALARY_EXPR,
        "max_salary",
    )


def build_speed_layer(feed: DataFrame, today: date) -> DataFrame:
    """Aggregate rows with a salary in 15-minute tumbling windows, from the start of ``today``."""
    return (
        feed.where(
            (col("event_time") >= timestamp_ntz_literal(start_of_day(today)))
            & isnotnull(SALARY_COLUMN)
        )
        .groupBy(time_window("event_time", timedelta(minutes=15)))
        .agg(count("*").alias("job_count"), avg(SALARY_COLUMN).alias("salary_avg"))
        .selectExpr("window.start AS period_start", "job_count", "salary_avg")
    )


def build_batch_layer(feed: DataFrame, today: date) -> DataFrame:
    """Aggregate each day before ``today``, with an exact median (too expensive in streaming)."""
    history = feed.where(col("event_time") < timestamp_ntz_literal(start_of_day(today)))
    history_with_day = history.withColumn(
        "period_start", to_date("event_time").cast("timestamp_ntz")
    )
    return describe_distribution(
        history_with_day, ["period_start"], SALARY_COLUMN, {"median_salary": 0.5}
    ).selectExpr(
        "period_start", "row_count AS job_count", "mean AS salary_avg", "median_salary"
    )


def speed_batch_serving(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Serve past days from the nightly batch layer and the current day from the speed layer."""
    store = TableStore(spark, out_dir)
    feed = table_stream(spark, data_dir, _FEED_TABLE, max_files)
    speed_table = KeyedTable(
        store, "salary_speed_layer", partition_by_period("period_start")
    )
    run_available_now(
        spark,
        [upsert_into(build_speed_layer(feed, as_of), speed_table, ["period_start"])],
    )
    daily_stats = build_batch_layer(read_table(spark, data_dir, _FEED_TABLE), as_of)
    batch_layer = store.table("salary_batch_layer").overwrite(daily_stats)
    speed_layer = speed_table.read().where(
        col("period_start") >= timestamp_ntz_literal(start_of_day(as_of))
    )
    return union_with_label(
        "layer", {"batch": batch_layer, "speed": speed_layer}
    ).select("period_start", "layer", "job_count", "salary_avg", "median_salary")
