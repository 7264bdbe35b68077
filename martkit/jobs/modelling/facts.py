"""Fact tables with derived attributes, milestones, currency conversion and polymorphic keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    trunc,
    when,
)

from martkit.functions.columns import first_matching_label, all_not_null
from martkit.functions.numbers import Banding, clip_upper, has_flags, pack_flags
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.behaviour import milestone_dates
from martkit.operators.joins import broadcast_if_small, lookup_join, polymorphic_join
from martkit.operators.quantiles import compute_medians
from martkit.operators.timeseries import forward_fill
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

# Shared by all models: use ``Banding.of`` in Python, or call these names as functions in SQL.
BANDINGS = {
    "salary_band": Banding([60_000, 100_000], ["entry", "mid", "senior"]),
    "seniority_band": Banding(
        [60_000, 100_000, 150_000],
        ["Entry", "Junior", "Mid", "Senior"],
        null_label="Entry",
    ),
}

# Bit masks for the ``job_flags`` column.
REMOTE, HIGH_PAY, SENIOR = 1, 2, 4

MILESTONE_EVENTS = {
    "first_application_date": "apply",
    "job_closed_date": "close",
    "job_filled_date": "hire",
}


def register_bandings(spark: SparkSession) -> None:
    """Register each of the ``BANDINGS`` as a SQL function in the session."""
    for name, banding in BANDINGS.items():
        banding.register(spark, name)


def banded_fact_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write postings that have a posted date, newest first, with salary bands and bit flags."""
    register_bandings(spark)
    salary = col(SALARY_COLUMN)
    flags = pack_flags(
        col("job_work_from_home"),
        salary > 150_000,
        col("job_title_short").ilike("%senior%"),
    )
    salary_label = coalesce(
        concat(lit("$"), salary.cast("string")), lit("Not disclosed")
    )
    banded_postings = (
        read_table(spark, data_dir, "job_postings_fact")
        .where(all_not_null("job_posted_date"))
        .select(
            "job_id",
            "job_posted_date",
            (salary < 30_000).alias("salary_potentially_unreliable"),
            *(banding.of(salary).alias(name) for name, banding in BANDINGS.items()),
            salary_label.alias("salary_label"),
            flags.alias("job_flags"),
            has_flags(flags, REMOTE | SENIOR).alias("remote_senior"),
        )
        .orderBy(desc("job_posted_date"), "job_id")
    )
    return (
        TableStore(spark, out_dir).table("banded_postings").overwrite(banded_postings)
    )


def build_accumulating_snapshot(postings: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per posting with its milestone dates, excluding null posted dates."""
    event_type = col("event_type")
    milestone_conditions = {
        name: event_type == event for name, event in MILESTONE_EVENTS.items()
    }
    job_milestones = (
        events.where(event_type.isin(*MILESTONE_EVENTS.values()))
        .select("event_id", "job_id", "event_type", "event_timestamp")
        .distinct()
        .groupBy("job_id")
        .agg(
            *milestone_dates("event_timestamp", milestone_conditions),
            count_if(event_type == "apply").alias("application_count"),
        )
    )
    return (
        postings.where(all_not_null("job_posted_date"))
        .select("job_id", "job_title_short", "job_location", "job_posted_date")
        .join(job_milestones, "job_id", "left")
        .fillna({"application_count": 0})
        .withColumn("days_to_hire", datediff("job_filled_date", "job_posted_date"))
    )


def hiring_milestones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each posting's hiring milestones and return them with the market's median days to hire.

    A market is a combination of quarter, job title and location.
    """
    snapshot = build_accumulating_snapshot(
        read_table(spark, data_dir, "job_postings_fact"),
        read_table(spark, data_dir, "candidate_events"),
    )
    stored_snapshot = (
        TableStore(spark, out_dir).table("hiring_milestones").overwrite(snapshot)
    )
    with_quarter = stored_snapshot.withColumn(
        "quarter", trunc("job_posted_date", "quarter")
    )
    market_keys = ["quarter", "job_title_short", "job_location"]
    filled_postings = with_quarter.where(all_not_null("days_to_hire"))
    medians = compute_medians(
        filled_postings, market_keys, "days_to_hire", "median_days_to_hire"
    )
    return lookup_join(with_quarter, medians, market_keys).drop(*market_keys)


def convert_to_usd(amounts: DataFrame, rates: DataFrame, date_column: str) -> DataFrame:
    """Convert ``original_value`` from ``original_currency`` at the rate as of ``date_column``.

    Rates are first forward-filled to one row per currency and day. That table is small enough to
    broadcast, which avoids shuffling the amounts.
    """
    valid_rates = rates.where(all_not_null("usd_rate")).selectExpr(
        "currency_code AS original_currency", "rate_date AS conversion_date", "usd_rate"
    )
    valid_rates = valid_rates.where("original_currency != 'USD'").distinct()
    max_rate_date = valid_rates.agg(F.max("conversion_date")).first()[0] or date.max
    daily_rates = forward_fill(
        valid_rates, ["original_currency"], "conversion_date", "_day", max_rate_date
    )
    rate = expr("if(original_currency = 'USD', 1, usd_rate)").cast("decimal(10,6)")
    usd_amount = F.round(col("original_value") * rate, 2).cast("decimal(28,2)")
    return (
        amounts.withColumn("_day", clip_upper(date_column, max_rate_date))
        .join(broadcast_if_small(daily_rates), ["original_currency", "_day"], "left")
        .select(
            *amounts.columns,
            rate.alias("conversion_rate"),
            "conversion_date",
            usd_amount.alias("dollars"),
        )
    )


def salary_currency_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert salaries to USD, keeping the original amount, rate and rate date for auditing."""
    salaries = (
        read_table(spark, data_dir, "job_postings_fact")
        .where(all_not_null(SALARY_COLUMN))
        .selectExpr(
            "job_id",
            "salary_year_avg AS original_value",
            "upper(trim(salary_currency)) AS original_currency",
            "job_posted_date",
        )
    )
    rates = read_table(spark, data_dir, "currency_rates")
    converted = convert_to_usd(salaries, rates, "job_posted_date")
    return converted.withColumnRenamed("dollars", "salary_year_avg_usd").drop(
        "job_posted_date"
    )


def change_actor_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each change's actor to a company or an employee by type, since their IDs overlap."""
    actors_by_type = {
        "company": read_table(spark, data_dir, "company_dim").selectExpr(
            "company_id AS actor_id", "company_name AS actor_name"
        ),
        "employee": read_table(spark, data_dir, "employees").selectExpr(
            "employee_id AS actor_id", "employee_name AS actor_name"
        ),
    }
    change_log = read_table(spark, data_dir, "job_change_log")
    changes = change_log.select("change_id", "actor_type", "actor_id").distinct()
    actor_type = col("actor_type")
    resolution_conditions = {
        "resolved": col("resolved"),
        "orphan": actor_type.isin(*actors_by_type),
    }
    return polymorphic_join(
        changes, "actor_type", "actor_id", actors_by_type, "change_id"
    ).select(
        "change_id",
        *(
            when(actor_type == name, col("actor_id")).alias(f"{name}_id")
            for name in actors_by_type
        ),
        "actor_name",
        first_matching_label(resolution_conditions, "untyped").alias("resolution"),
    )
