"""Predict salaries for new postings from historical ones.

The baseline is the median salary per title, which explains most of a salary and is robust to
outliers. A ridge regression then learns a multiplicative adjustment for location and remote work.
"""

import logging
import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
)

from martkit.functions.columns import is_true, all_not_null
from martkit.functions.numbers import within
from martkit.functions.text import normalize_place_name
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.joins import overall, union_all
from martkit.operators.quantiles import compute_medians
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import (
    MAX_PLAUSIBLE_SALARY,
    MIN_PLAUSIBLE_SALARY,
    read_table,
)

logger = logging.getLogger(__name__)

PREDICTION_SCHEMA = "job_id bigint, actual_salary bigint, baseline_salary double, predicted_salary double"

# Smoothing for the location target encoding: each location gets this many pseudo-observations at
# the baseline salary, which shrinks the effect of rare locations towards zero.
_PRIOR_WEIGHT = 5
_FEATURES = ("location_effect", "is_remote")


class SalaryModel:
    """A salary model persisted in ``store``: title medians, location effects and the regression."""

    def __init__(self, store: TableStore) -> None:
        self._medians = store.table("title_medians")
        self._effects = store.table("location_effects")
        self._regression = store.path("regression")

    def train(self, postings: DataFrame) -> None:
        """Fit the model to postings with an ``actual_salary`` and save it."""
        # The global median is stored under the null title.
        with_global_group = union_all([postings, postings.select("actual_salary")])
        self._medians.overwrite(
            compute_medians(
                with_global_group, ["job_title_short"], "actual_salary", "median"
            )
        )
        examples = self._with_baseline(postings).withColumn(
            "label", log(col("actual_salary") / col("baseline_salary"))
        )
        location_totals = examples.groupBy("place").agg(
            F.sum("label").alias("label_sum"), count("*").alias("examples")
        )
        # Leave-one-out encoding avoids target leakage: as at prediction time, a posting's own
        # salary does not contribute to its location effect.
        leave_one_out_effect = expr(
            f"(label_sum - label) / (examples - 1 + {_PRIOR_WEIGHT})"
        )
        training_df = examples.join(
            self._effects.overwrite(location_totals), "place"
        ).withColumn("location_effect", leave_one_out_effect)
        stages = [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LinearRegression(regParam=0.001, solver="normal"),
        ]
        Pipeline(stages=stages).fit(training_df).save(self._regression)

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add ``baseline_salary`` and ``predicted_salary`` using the saved model."""
        location_effect = expr(f"zeroifnull(label_sum / (examples + {_PRIOR_WEIGHT}))")
        inputs = self._with_baseline(postings).join(
            self._effects.read(), "place", "left"
        )
        scored = PipelineModel.load(self._regression).transform(
            inputs.withColumn("location_effect", location_effect)
        )
        estimate = col("baseline_salary") * exp("prediction")
        floored = greatest(estimate, lit(MIN_PLAUSIBLE_SALARY))
        predicted = least(floored, lit(MAX_PLAUSIBLE_SALARY)).alias("predicted_salary")
        return scored.select(*postings.columns, "baseline_salary", predicted)

    def _with_baseline(self, postings: DataFrame) -> DataFrame:
        medians = self._medians.read()
        global_median = overall(
            medians.where("job_title_short IS NULL"), F.max("median")
        )
        return postings.join(medians, "job_title_short", "left").withColumns(
            {
                "baseline_salary": coalesce("median", global_median),
                "place": normalize_place_name(coalesce("job_location", lit(""))),
                "is_remote": is_true("job_work_from_home").cast("double"),
            }
        )


def salary_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on postings before ``train_before`` and predict salaries from that date onwards."""
    store = TableStore(spark, out_dir)
    postings = read_table(spark, data_dir, "job_postings_fact").select(
        "job_id",
        "job_title_short",
        "job_location",
        "job_work_from_home",
        "job_posted_date",
        within(SALARY_COLUMN, MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY).alias(
            "actual_salary"
        ),
    )
    is_before_cutoff = col("job_posted_date") < train_before
    training_df = postings.where(is_before_cutoff).where(all_not_null("actual_salary"))
    if training_df.isEmpty():
        logger.warning("there is nothing to train on before %s", train_before)
        return create_literal_df(spark, [], PREDICTION_SCHEMA)
    model_path = store.path(f"salary_model/{uuid.uuid4()}")
    model = SalaryModel(TableStore(spark, model_path))
    model.train(training_df)
    scored = model.predict(postings.where(~is_before_cutoff)).select(
        "job_id", "actual_salary", "baseline_salary", "predicted_salary"
    )
    predictions = store.table("salary_predictions").overwrite(scored, model=model_path)
    mean_abs_errors = predictions.selectExpr(
        "avg(abs(predicted_salary - actual_salary))",
        "avg(abs(baseline_salary - actual_salary))",
    )
    logger.info(
        "mean absolute error: %s for the model, %s for the baseline",
        *mean_abs_errors.first(),
    )
    return predictions
