"""Predict which postings fill quickly, using point-in-time features as of the posting date."""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    log,
    to_date,
    zeroifnull,
)

from martkit.functions.columns import is_true, named
from martkit.functions.numbers import within
from martkit.jobs.common import SALARY_COLUMN
from martkit.jobs.history.point_in_time import (
    LOCATION_SALARY_FEATURE,
    compute_location_salary_features,
    join_feature_as_of,
)
from martkit.plans.lineage import materialise
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import (
    MAX_PLAUSIBLE_SALARY,
    MIN_PLAUSIBLE_SALARY,
    read_table,
)

QUICK_FILL_DAYS = 30

# The one-month gap ensures that all training labels are final before the scoring period starts.
TRAINING_PERIOD = (date(2023, 4, 1), date(2023, 11, 30))
SCORING_PERIOD = (date(2024, 1, 1), date(2024, 2, 29))

FEATURES = ("is_remote", "pay_disclosed", "pay_level", "pay_against_location")
_REFERENCE_SALARY = 100_000


def label_postings(postings_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add the ``filled_quickly`` label: true if a hire occurred within 30 days of posting."""
    hires_df = events_df.where("event_type = 'hire'").select(
        "job_id", to_date("event_timestamp").alias("hired_on")
    )
    quick_fills_df = (
        hires_df.distinct()
        .join(postings_df, "job_id")
        .where(datediff("hired_on", "job_posted_date").between(0, QUICK_FILL_DAYS))
        .selectExpr("job_id", "true AS filled_quickly")
        .distinct()
    )
    return postings_df.join(quick_fills_df, "job_id", "left").fillna(
        {"filled_quickly": False}
    )


def with_features(postings_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns. Location salaries use only history before each posting date."""
    salary = within(SALARY_COLUMN, MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY)
    location_salary_df = materialise(
        compute_location_salary_features(history_df.withColumn(SALARY_COLUMN, salary))
    )
    features = {
        "is_remote": is_true("job_work_from_home").cast("double"),
        "pay_disclosed": isnotnull(salary).cast("double"),
        "pay_level": zeroifnull(log(salary / _REFERENCE_SALARY)),
        "pay_against_location": zeroifnull(log(salary / col("feature_value"))),
    }
    joined_df = join_feature_as_of(
        postings_df, location_salary_df, LOCATION_SALARY_FEATURE
    )
    return joined_df.select(*postings_df.columns, *named(features))


def train(training_df: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to ``model_path``.

    Falls back to the Laplace-smoothed base rate if the training set does not contain both classes.
    """
    row_count, positive_count = training_df.agg(
        count("*"), count_if("filled_quickly")
    ).first()
    if 0 < positive_count < row_count:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-4),
        ]
    else:
        base_rate = (positive_count + 1) / (row_count + 2)
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {base_rate}D AS base_rate FROM __THIS__"
            )
        ]
    labelled_df = training_df.withColumn("label", col("filled_quickly").cast("double"))
    Pipeline(stages=stages).fit(labelled_df).save(model_path)


def score(postings_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``fill_probability`` using the model saved at ``model_path``."""
    scored_df = PipelineModel.load(model_path).transform(postings_df)
    has_probability = "probability" in scored_df.columns
    probability = (
        vector_to_array(col("probability"))[1] if has_probability else col("base_rate")
    )
    return scored_df.select(*postings_df.columns, probability.alias("fill_probability"))


def quick_fill_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the quick-fill model on the training period and score the scoring-period postings."""
    store = TableStore(spark, out_dir)
    history_df = read_table(spark, data_dir, "job_postings_fact").select(
        "job_id", "job_posted_date", "job_location", "job_work_from_home", SALARY_COLUMN
    )
    posted_date = col("job_posted_date")
    is_training = posted_date.between(*TRAINING_PERIOD)
    is_scoring = posted_date.between(*SCORING_PERIOD)
    features_df = materialise(
        with_features(history_df.where(is_training | is_scoring), history_df)
    )
    labelled_df = label_postings(
        features_df, read_table(spark, data_dir, "candidate_events")
    )
    model_path = store.path(f"fill_model/{uuid.uuid4()}")
    train(
        store.table("fill_training_set").overwrite(labelled_df.where(is_training)),
        model_path,
    )
    scored_df = score(labelled_df.where(is_scoring), model_path)
    return store.table("fill_predictions").overwrite(
        scored_df.select("job_id", "filled_quickly", "fill_probability"),
        model=model_path,
    )
