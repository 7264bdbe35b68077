"""Candidate behaviour reports: sessions, activity, retention, funnels and attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    first,
    min_by,
    struct,
    to_date,
)

from martkit.functions.columns import all_not_null
from martkit.functions.numbers import percentage
from martkit.operators.asof import asof_join
from martkit.operators.behaviour import (
    funnel_progress,
    monthly_cohorts,
    runs,
    sessionize,
)
from martkit.operators.joins import lookup_join
from martkit.operators.ordered import OrderedGroups
from martkit.sources.schemas import create_literal_df
from martkit.sources.warehouse import read_table

SESSION_GAP = timedelta(days=7)
FUNNEL_STEPS = ("view", "apply", "interview")


def candidate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each candidate's job views, splitting on inactivity gaps longer than a week."""
    views = (
        read_table(spark, data_dir, "candidate_events")
        .where("event_type = 'view'")
        .where(all_not_null("candidate_id", "event_timestamp"))
        .select("event_id", "candidate_id", "job_id", "event_timestamp")
    )
    titles = read_table(spark, data_dir, "job_postings_fact").select(
        "job_id", "job_title_short"
    )
    views_with_title = lookup_join(
        views, titles, ["job_id"], spread_by="event_id"
    ).distinct()
    session_start = F.min("first_time")
    session_end = F.max("last_time")
    return (
        sessionize(
            views_with_title,
            ["candidate_id"],
            "event_timestamp",
            SESSION_GAP,
            ["job_title_short"],
        )
        .groupBy("candidate_id", "session_no")
        .agg(
            session_start.alias("session_start"),
            session_end.alias("session_end"),
            datediff(session_end, session_start).alias("span_days"),
            F.sum("events").alias("view_count"),
            count_distinct("job_title_short").alias("distinct_titles"),
        )
    )


def candidate_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's daily and cumulative event counts, first event date and first job."""
    candidate_window = Window.partitionBy("candidate_id").orderBy("event_date")
    return (
        read_table(spark, data_dir, "candidate_events")
        .where(all_not_null("candidate_id", "event_timestamp"))
        .select("event_id", "candidate_id", "job_id", "event_timestamp")
        .distinct()
        .groupBy("candidate_id", to_date("event_timestamp").alias("event_date"))
        .agg(
            count("*").alias("events"),
            min_by("job_id", struct("event_timestamp", "event_id")).alias(
                "opening_job"
            ),
        )
        .select(
            "candidate_id",
            "event_date",
            "events",
            F.sum("events").over(candidate_window).alias("events_so_far"),
            first("event_date").over(candidate_window).alias("first_date"),
            first("opening_job").over(candidate_window).alias("first_job_id"),
        )
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, *, months: int = 6
) -> DataFrame:
    """Compute next-day and monthly retention for each monthly cohort of new candidates."""

    def pct_of_cohort(count_column: str) -> Column:
        return percentage(count_column, "cohort_size", 2).cast("decimal(5,2)")

    events = read_table(spark, data_dir, "candidate_events")
    return monthly_cohorts(events, "candidate_id", "event_timestamp", months).select(
        "cohort_month",
        "months_since_cohort",
        "cohort_size",
        col("active").alias("active_candidates"),
        pct_of_cohort("active").alias("retention_rate_pct"),
        pct_of_cohort("back_next_day").alias("next_day_pct"),
    )


def strict_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate-job pairs and distinct candidates that reach each funnel step.

    Steps must occur in order for the same job: view, apply, interview.
    """
    funnel_keys = ["candidate_id", "job_id"]
    events = read_table(spark, data_dir, "candidate_events").where(
        all_not_null(*funnel_keys)
    )
    step_conditions = [col("event_type") == step for step in FUNNEL_STEPS]
    step_counts = (
        funnel_progress(events, funnel_keys, "event_timestamp", step_conditions)
        .groupBy("step_no")
        .agg(
            count("*").alias("pair_count"),
            count_distinct("candidate_id").alias("candidate_count"),
        )
    )
    steps = create_literal_df(
        spark, enumerate(FUNNEL_STEPS, start=1), "step_no int, step_name string"
    )
    return steps.join(step_counts, "step_no", "left").fillna(0)


def repeated_event_runs(
    spark: SparkSession, data_dir: str, *, min_length: int = 3
) -> DataFrame:
    """Find each candidate's runs of at least ``min_length`` consecutive events of the same type."""
    events = (
        read_table(spark, data_dir, "candidate_events")
        .where(all_not_null("candidate_id", "event_timestamp"))
        .select("event_id", "candidate_id", "event_type", "event_timestamp")
    )
    groups = OrderedGroups.of(events, ["candidate_id"], ["event_timestamp", "event_id"])
    return runs(events.distinct(), groups, "event_type", min_length).selectExpr(
        "first.event_id AS first_event_id",
        "candidate_id",
        "event_type",
        "first.event_timestamp AS run_start",
        "last.event_timestamp AS run_end",
        "run_length",
    )


def application_attribution(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Attribute each application to the candidate's last view or save of the job within ``days``.

    Timestamp ties go to the highest event ID. Applications with no matching touchpoint are kept.
    """
    events = read_table(spark, data_dir, "candidate_events")
    join_keys = ["candidate_id", "job_id"]
    applications = events.where("event_type = 'apply'")
    touchpoints = events.where("event_type IN ('view', 'save')")
    touchpoints = touchpoints.select(
        *join_keys, "event_id", "event_type", "event_timestamp"
    )
    return asof_join(
        applications.selectExpr(
            "event_id", *join_keys, "event_timestamp AS applied_at"
        ),
        touchpoints.toDF(*join_keys, "touch_event_id", "touch_type", "touched_at"),
        join_keys,
        "applied_at",
        "touched_at",
        tolerance=timedelta(days=days),
        tiebreak=["touch_event_id"],
        drop_copies=True,
    )
