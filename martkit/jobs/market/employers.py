"""Job market reports on employers, locations and applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from martkit.functions.columns import all_not_null
from martkit.functions.numbers import rounded_ratio, weighted_mean
from martkit.jobs.common import SALARY_COLUMN, with_geocoding
from martkit.operators.joins import lookup_join, overall
from martkit.sources.warehouse import read_table


def company_hiring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise posting counts, average salary, remote share and top job title per company.

    Companies with no postings are included.
    """
    title = col("job_title_short")
    posting_count = col("postings")
    company_stats = (
        read_table(spark, data_dir, "job_postings_fact")
        .groupBy("company_id", title)
        .agg(
            count("*").alias("postings"),
            count("job_work_from_home").alias("flags"),
            count_if("job_work_from_home").alias("remote"),
            count(SALARY_COLUMN).alias("salaries"),
            F.sum(col(SALARY_COLUMN).cast("double")).alias("pay"),
        )
        .groupBy("company_id")
        .agg(
            F.sum(posting_count).alias("total_postings"),
            F.sum(when(title == "Data Engineer", posting_count)).alias(
                "data_engineer_postings"
            ),
            (F.sum("remote") > 0).alias("has_remote"),
            try_divide(100 * F.sum("remote"), F.sum("flags")).alias("remote_pct"),
            try_divide(F.sum("pay"), F.sum("salaries")).alias("avg_salary"),
            min_by(title, struct(-posting_count, title)).alias("top_title"),
        )
    )
    return (
        read_table(spark, data_dir, "company_dim")
        .select("company_id", "company_name")
        .join(company_stats, "company_id", "left")
        .fillna({"total_postings": 0, "data_engineer_postings": 0, "has_remote": False})
    )


def cross_border_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of postings located outside the company's headquarters country."""
    geocoding = read_table(spark, data_dir, "location_geocoding")
    companies = read_table(spark, data_dir, "company_dim")
    headquarters = with_geocoding(
        companies, geocoding, "country", location="company_hq_location"
    )
    postings = read_table(spark, data_dir, "job_postings_fact")
    home_countries = headquarters.selectExpr("company_id", "country AS home_country")
    enriched = lookup_join(
        postings, home_countries, ["company_id"], "inner", spread_by="job_id"
    )
    posting_count = count("*")
    abroad_count = count_if(col("country") != col("home_country"))
    return (
        with_geocoding(enriched, geocoding, "country")
        .where(all_not_null("job_posted_date", "country", "home_country"))
        .groupBy("job_posted_date")
        .agg(
            posting_count.alias("posting_count"),
            abroad_count.alias("abroad_count"),
            rounded_ratio(abroad_count, posting_count, 2)
            .cast("decimal(3,2)")
            .alias("abroad_rate"),
        )
    )


def market_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sets of (title, location) markets with high-salary and with remote postings.

    A single aggregation determines each market's membership in the union, intersection and
    difference.
    """
    is_high_salary = col(SALARY_COLUMN) > 120_000
    is_remote = col("job_work_from_home")
    has_high_salary = col("well_paid") > 0
    has_remote = col("remote") > 0
    operations = array(
        lit("union"),
        when(has_high_salary, when(has_remote, "intersect").otherwise("except")),
    )
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .where(is_high_salary | is_remote)
        .groupBy("job_title_short", "job_location")
        .agg(
            count_if(is_high_salary).alias("well_paid"),
            count_if(is_remote).alias("remote"),
        )
        .select(
            explode(array_compact(operations)).alias("operation"),
            "job_title_short",
            "job_location",
            (col("well_paid") + col("remote")).alias("occurrences"),
        )
    )


def postings_without_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that have no applications.

    An application with a null ``job_id`` could belong to any posting. SQL's NOT IN would return
    no rows in that case; this anti join keeps the postings and sets ``certain`` to false.
    """
    events = read_table(spark, data_dir, "candidate_events")
    applications = events.where("event_type = 'apply'")
    view_counts = (
        events.where("event_type = 'view'")
        .groupBy("job_id")
        .agg(count_distinct("event_id").alias("views"))
    )
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .join(applications.select("job_id").distinct(), "job_id", "left_anti")
        .join(view_counts, "job_id", "left")
        .select(
            "job_id",
            "job_title_short",
            "job_posted_date",
            zeroifnull("views").alias("view_count"),
            overall(applications, count_if(isnull("job_id")) == 0).alias("certain"),
        )
    )


def application_weighted_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job title's average salary with its average weighted by application count."""
    application_counts = (
        read_table(spark, data_dir, "candidate_events")
        .where("event_type = 'apply'")
        .groupBy("job_id")
        .agg(count_distinct("event_id").alias("applications"))
    )
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .join(application_counts, "job_id", "left")
        .groupBy("job_title_short")
        .agg(
            count("*").alias("posting_count"),
            zeroifnull(F.sum("applications")).alias("application_count"),
            avg(SALARY_COLUMN).alias("avg_salary"),
            weighted_mean(SALARY_COLUMN, "applications").alias("applied_salary"),
        )
    )
