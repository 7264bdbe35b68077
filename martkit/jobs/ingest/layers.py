"""Multi-stage ingestion jobs that persist the postings at each layer."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nvl2, when

from martkit.errors import DataQualityError, LoadError
from martkit.functions.columns import first_matching_label, is_true
from martkit.functions.numbers import clip_upper, within
from martkit.functions.text import folded
from martkit.jobs.common import (
    ARRIVAL_ORDER,
    POSTING_COLUMNS_WITH_ID,
    SALARY_COLUMN,
    posted_within,
)
from martkit.operators.dedup import keep_last
from martkit.operators.merge import upsert
from martkit.operators.quantiles import impute_median
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import (
    AS_OF_DATE,
    MAX_PLAUSIBLE_SALARY,
    MIN_PLAUSIBLE_SALARY,
    read_table,
)

GOLD_START_DATE = date(2023, 1, 1)
UNDISCLOSED_SALARY = -1

# Output tables of the three stages of a feed pipeline run.
EXTRACT = "feed_extract"
STAGING = "feed_staging"
FACT = "cleaned_postings"


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clean salaries and locations, keeping the original salary for auditing."""
    plausible_salary = within(SALARY_COLUMN, MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY)
    return bronze.select(
        "job_id",
        "job_title_short",
        nvl2(SALARY_COLUMN, plausible_salary, lit(UNDISCLOSED_SALARY)).alias(
            "salary_year_avg_usd"
        ),
        "job_work_from_home",
        "job_posted_date",
        folded("job_location").alias("job_location"),
        col(SALARY_COLUMN).alias("original_salary"),
    )


def to_gold(silver: DataFrame) -> DataFrame:
    """Filter to the reporting period and label each salary as valid, outlier or not disclosed."""
    salary_validity = first_matching_label(
        {
            "Not Disclosed": isnull("original_salary"),
            "Outlier": isnull("salary_year_avg_usd"),
        },
        "Valid",
    )
    reporting_df = silver.where(col("job_posted_date") >= GOLD_START_DATE)
    return reporting_df.withColumn("salary_validity", salary_validity).drop(
        "original_salary"
    )


def medallion_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the silver and gold tables from the bronze postings, and return the gold table."""
    store = TableStore(spark, out_dir)
    bronze = read_table(spark, data_dir, "job_postings_fact")
    silver = store.table("postings_silver").overwrite(to_silver(bronze))
    return store.table("postings_gold").overwrite(to_gold(silver))


def handle_salary_outliers(extract_df: DataFrame) -> DataFrame:
    """Cap salaries above the maximum, null those below the minimum and add ``validation_status``."""
    salary = col(SALARY_COLUMN)
    status_conditions = {
        "failed": isnull("job_posted_date"),
        "outlier_cleaned": ~salary.between(MIN_PLAUSIBLE_SALARY, MAX_PLAUSIBLE_SALARY),
    }
    return extract_df.withColumns(
        {
            SALARY_COLUMN: when(
                salary >= MIN_PLAUSIBLE_SALARY, clip_upper(salary, MAX_PLAUSIBLE_SALARY)
            ),
            "validation_status": first_matching_label(status_conditions, "pass"),
        }
    )


def merge_staged(fact: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Upsert the latest non-failed row per job and date. Existing postings keep their title."""
    merge_keys = ["job_id", "job_posted_date"]
    latest_df = keep_last(
        staged_df.where("validation_status != 'failed'"), merge_keys, ARRIVAL_ORDER
    )
    return upsert(fact, latest_df, merge_keys, insert_only=["job_title_short"])


@dataclass(frozen=True)
class FeedPipelineRun:
    """One extract, clean and load run. Each stage persists its output and can be rerun alone."""

    store: TableStore
    run_id: str

    def is_done(self, output: str) -> bool:
        """Return whether this run has published the table ``output``."""
        return self.store.table(output).notes().get("run_id") == self.run_id

    def extract(self, feed: DataFrame) -> None:
        """Copy the raw feed to the extract table, tagged with the run id."""
        extract_df = feed.select(
            *POSTING_COLUMNS_WITH_ID, *ARRIVAL_ORDER, lit(self.run_id).alias("run_id")
        )
        self.store.table(EXTRACT).overwrite(extract_df, run_id=self.run_id)

    def clean(self) -> None:
        """Handle salary outliers in this run's extract and write it to the staging table."""
        self.store.table(STAGING).overwrite(
            handle_salary_outliers(self.read(EXTRACT)), run_id=self.run_id
        )

    def load(self, initial: DataFrame) -> None:
        """Merge this run's staged rows into the fact table, seeded from ``initial`` if missing."""
        fact = self.store.table(FACT)
        fact.overwrite(
            merge_staged(fact.read_or(initial), self.read(STAGING)), run_id=self.run_id
        )

    def read(self, output: str) -> DataFrame:
        """Read a stage's output; raise ``LoadError`` unless that stage succeeded in this run."""
        if not self.is_done(output):
            raise LoadError(f"run {self.run_id} has not written {output} yet")
        return self.store.table(output).read()


def extract_clean_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Extract the feed, handle its salary outliers and merge it into a copy of the fact table.

    ``as_of`` is used as the run id, so a rerun for the same date skips the completed stages.
    """
    run = FeedPipelineRun(TableStore(spark, out_dir), as_of.isoformat())
    if not run.is_done(EXTRACT):
        run.extract(read_table(spark, data_dir, "job_postings_feed"))
    if not run.is_done(STAGING):
        run.clean()
    if not run.is_done(FACT):
        null_status = lit(None).cast("string").alias("validation_status")
        run.load(
            read_table(spark, data_dir, "job_postings_fact").select(
                *POSTING_COLUMNS_WITH_ID, null_status
            )
        )
    return run.read(FACT)


def recent_postings_enrichment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Build the last week's reporting table, imputing missing salaries with the title's median.

    A week without postings indicates a broken upstream load, so it raises ``DataQualityError``.
    """
    postings = read_table(spark, data_dir, "job_postings_fact").select(
        *POSTING_COLUMNS_WITH_ID
    )
    recent_df = postings.where(posted_within(7, as_of))
    if recent_df.isEmpty():
        raise DataQualityError(f"no postings in the week before {as_of}")
    report_df = impute_median(
        recent_df, ["job_title_short"], SALARY_COLUMN, "salary_year_avg_imputed"
    ).select(
        "job_id",
        "job_title_short",
        "salary_year_avg_imputed",
        "job_posted_date",
        "job_location",
        is_true("job_work_from_home").cast("int").alias("is_remote_eligible"),
    )
    return TableStore(spark, out_dir).table("recent_postings").overwrite(report_df)
