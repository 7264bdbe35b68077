"""Point-in-time joins that prevent future data from leaking into training sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, expr, lit, make_dt_interval

from martkit.functions.columns import all_not_null
from martkit.jobs.common import SALARY_COLUMN, read_change_log
from martkit.operators.asof import asof_join
from martkit.operators.timeseries import trailing_mean
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

LOCATION_SALARY_FEATURE = "location_avg_salary_30d"
FEATURE_TTL_HOURS = 720


def point_in_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each candidate event with its job's location and remote status as of the event time.

    Events for jobs that did not exist at that time are dropped.
    """
    events = read_table(spark, data_dir, "candidate_events").select(
        "event_id", "job_id", "event_type", "event_timestamp"
    )
    log = read_change_log(spark, data_dir, ["job_location", "job_work_from_home"])
    valid_events = events.where(all_not_null("job_id", "event_timestamp"))
    return (
        log.attach_to(valid_events, "event_timestamp", drop_copies=True)
        .where("existed")
        .select(*events.columns, col(log.time).alias("valid_from"), *log.values)
    )


def compute_location_salary_features(postings: DataFrame) -> DataFrame:
    """Compute each location's trailing 30-day mean salary, available from the next midnight."""
    valid_postings = postings.where(all_not_null("job_location", SALARY_COLUMN))
    salary = col(SALARY_COLUMN).cast("decimal(19,0)")
    means = trailing_mean(
        valid_postings, ["job_location"], "job_posted_date", salary, 29, "feature_value"
    )
    return means.select(
        "job_location",
        lit(LOCATION_SALARY_FEATURE).alias("feature_name"),
        "feature_value",
        date_add("job_posted_date", 1)
        .cast("timestamp_ntz")
        .alias("feature_computed_at"),
        lit(FEATURE_TTL_HOURS).alias("feature_ttl_hours"),
    ).withColumn(
        "feature_expires_at",
        col("feature_computed_at") + make_dt_interval(hours="feature_ttl_hours"),
    )


def join_feature_as_of(
    postings: DataFrame, features: DataFrame, feature_name: str
) -> DataFrame:
    """Add the location's feature value as of the start of the posting date, or null if expired."""
    versions = features.where(col("feature_name") == feature_name).select(
        "job_location", "feature_computed_at", "feature_value", "feature_expires_at"
    )
    lookups = postings.withColumn(
        "looked_up_at", col("job_posted_date").cast("timestamp_ntz")
    )
    joined = asof_join(
        lookups, versions, ["job_location"], "looked_up_at", "feature_computed_at"
    )
    unexpired_value = expr(
        "if(looked_up_at < feature_expires_at, feature_value, NULL) AS feature_value"
    )
    return joined.select(*postings.columns, "feature_computed_at", unexpired_value)


def feature_store_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each location's 30-day mean salary as a feature and look it up for each posting."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    table = TableStore(spark, out_dir).table("location_features")
    features = table.overwrite(compute_location_salary_features(postings))
    entities = postings.select("job_id", "job_location", "job_posted_date")
    return join_feature_as_of(entities, features, LOCATION_SALARY_FEATURE).drop(
        "job_posted_date"
    )
