"""Salary distributions, rankings and peer comparisons."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, desc, floor, greatest, least, lit

from martkit.functions.columns import first_matching_label, all_not_null
from martkit.functions.numbers import rounded_ratio
from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.bands import band_join, nearest_peers
from martkit.operators.joins import union_with_label
from martkit.operators.quantiles import describe_distribution, equal_count_buckets
from martkit.operators.ranking import (
    nth_highest,
    peer_statistics,
    rank_descending,
    top_n,
    top_n_per_group,
)
from martkit.sources.warehouse import read_table

HISTOGRAM_BANDS, HISTOGRAM_WIDTH = 20, 25_000
PEER_TOLERANCE = Decimal("0.15")


def median_salary_by_title(
    spark: SparkSession, data_dir: str, *, min_median: int = 90_000
) -> DataFrame:
    """Report the mean and exact quartiles of each title whose median is above ``min_median``."""
    quartiles = {"p25_salary": 0.25, "median_salary": 0.5, "p75_salary": 0.75}
    postings = read_table(spark, data_dir, "job_postings_fact")
    return (
        describe_distribution(
            postings,
            ["job_title_short"],
            SALARY_COLUMN,
            quartiles,
            {"p75_discrete": 0.75},
        )
        .where(col("median_salary") > min_median)
        .selectExpr(
            "job_title_short",
            "row_count AS posting_count",
            "row_count - value_count AS missing_salary",
            "mean AS avg_salary",
            *quartiles,
            "p75_discrete",
        )
    )


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise salaries by quartile (overall and for remote data engineers) and histogram bin."""
    postings_with_salary = read_table(spark, data_dir, "job_postings_fact").where(
        all_not_null(SALARY_COLUMN)
    )
    remote_engineers = postings_with_salary.where(
        "job_title_short = 'Data Engineer' AND job_work_from_home"
    )
    segments = union_with_label(
        "scheme",
        {
            "quartile": postings_with_salary,
            "remote_engineer_quartile": remote_engineers,
        },
    )
    salary = col(SALARY_COLUMN)
    bin_number = least(floor(salary / HISTOGRAM_WIDTH), lit(HISTOGRAM_BANDS)) + 1
    histogram = postings_with_salary.select(
        lit("histogram").alias("scheme"),
        greatest(bin_number, lit(0)).cast("int").alias("bucket"),
        salary,
        lit(1).alias("ties"),
    )
    salary_sum = F.sum(salary.cast("decimal(19,0)") * col("ties"))
    return (
        equal_count_buckets(segments, ["scheme"], SALARY_COLUMN, 4)
        .unionByName(histogram)
        .groupBy("scheme", "bucket")
        .agg(
            F.sum("ties").alias("posting_count"),
            F.min(salary).alias("min_salary"),
            F.max(salary).alias("max_salary"),
            rounded_ratio(salary_sum, F.sum("ties"), 0)
            .cast("bigint")
            .alias("avg_salary"),
        )
    )


def salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salaries within each title, adding a tier, lag/lead values and an above-average flag."""
    columns = ["job_id", "job_title_short", SALARY_COLUMN]
    postings = read_table(spark, data_dir, "job_postings_fact").select(*columns)
    group_size = col("group_rows")
    tier_conditions = {
        tier: col("dense_rank") <= ceil(group_size * tier / 4) for tier in (1, 2, 3)
    }
    is_above_mean = col(SALARY_COLUMN).cast("decimal(19,0)") * group_size > col(
        "group_total"
    )
    return rank_descending(
        postings, ["job_title_short"], SALARY_COLUMN, "job_id"
    ).select(
        *columns,
        "row_no",
        col("previous_value").alias("prev_salary"),
        col("next_value").alias("next_salary"),
        col("rank").alias("salary_rank"),
        col("dense_rank").alias("dense_salary_rank"),
        col("percent_rank").alias("relative_rank"),
        col("cume_dist").alias("cumulative_share"),
        first_matching_label(tier_conditions, 4).alias("salary_tier"),
        is_above_mean.alias("above_title_avg"),
    )


def salary_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each posting with those of the same title that pay within 15% of its salary."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    peer_stats = peer_statistics(
        postings, ["job_title_short"], SALARY_COLUMN, PEER_TOLERANCE, "job_id"
    )
    return peer_stats.selectExpr(
        "job_id",
        SALARY_COLUMN,
        "peer_count",
        "peer_min - salary_year_avg AS min_diff",
        "peer_max - salary_year_avg AS max_diff",
        "peer_mean AS peer_avg_salary",
    )


def get_top_paying_jobs(
    postings: DataFrame, min_salary: int, row_limit: int
) -> DataFrame:
    """Return the top ``row_limit`` postings paying at least ``min_salary``, ranked in ``place``."""
    eligible_postings = postings.where(col(SALARY_COLUMN) >= min_salary)
    return top_n(eligible_postings, [desc(SALARY_COLUMN), "job_id"], row_limit)


def top_paying_postings(
    spark: SparkSession, data_dir: str, *, min_salary: int = 130_000, row_limit: int = 5
) -> DataFrame:
    """List the top-paying postings per location and overall, and the second-highest salary."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    postings_with_salary = postings.where(all_not_null(SALARY_COLUMN)).select(
        "job_id", "job_location", SALARY_COLUMN
    )
    rankings = {
        "location": top_n_per_group(
            postings_with_salary, ["job_location"], [desc(SALARY_COLUMN), "job_id"], 2
        ),
        "overall": get_top_paying_jobs(postings_with_salary, min_salary, row_limit),
        "second_highest": nth_highest(
            postings_with_salary, SALARY_COLUMN, 2
        ).withColumn("place", lit(2)),
    }
    overall_mean = lit(postings_with_salary.agg(avg(SALARY_COLUMN)).first()[0]).cast(
        "double"
    )
    diff_from_mean = (col(SALARY_COLUMN) - overall_mean).alias("above_average")
    return union_with_label("list_name", rankings).select(
        "list_name", "place", *postings_with_salary.columns, diff_from_mean
    )


def feed_salary_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed row with fact table postings of the same title within 15% of its salary.

    Returns the peer count and the nearest peer. Postings with the same ``job_id`` are excluded.
    """
    columns = ["job_id", "job_title_short", SALARY_COLUMN]
    benchmarks = band_join(
        read_table(spark, data_dir, "job_postings_feed").select("feed_id", *columns),
        read_table(spark, data_dir, "job_postings_fact"),
        ["job_title_short"],
        SALARY_COLUMN,
        PEER_TOLERANCE,
        id_column="job_id",
        spread_by="feed_id",
    )
    return benchmarks.selectExpr(
        *("feed_id", "job_id", SALARY_COLUMN, "peer_count"),
        *(
            "nearest_id AS nearest_job_id",
            f"nearest_value - {SALARY_COLUMN} AS salary_diff",
        ),
    )


def feed_comparable_postings(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """List the ``count`` same-title fact table postings nearest in salary to each feed row.

    Candidates are the peers that ``feed_salary_benchmark`` counts, with ties broken by the
    smallest id. Feed rows without peers are omitted.
    """
    columns = ["job_id", "job_title_short", SALARY_COLUMN]
    comparable_postings = nearest_peers(
        read_table(spark, data_dir, "job_postings_feed").select("feed_id", *columns),
        read_table(spark, data_dir, "job_postings_fact"),
        ["job_title_short"],
        SALARY_COLUMN,
        PEER_TOLERANCE,
        count=count,
        id_column="job_id",
        spread_by="feed_id",
    )
    return comparable_postings.selectExpr(
        *("feed_id", "job_id", SALARY_COLUMN, "place"),
        *("peer_id AS peer_job_id", f"peer_value - {SALARY_COLUMN} AS salary_diff"),
    )
