"""Reports on skill demand, skill co-occurrence and job similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, count, desc, row_number

from martkit.jobs.common import SALARY_COLUMN, mean_salary
from martkit.operators.graph import co_occurrence
from martkit.operators.joins import relational_divide
from martkit.operators.similar_sets import find_most_similar
from martkit.sources.warehouse import read_table


def _read_job_skill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``job_id`` and ``skill_name`` for each job-skill row with a match in ``skills_dim``."""
    job_skills = read_table(spark, data_dir, "skills_job_dim")
    skills = read_table(spark, data_dir, "skills_dim")
    return job_skills.join(skills, "skill_id").select("job_id", "skill_name")


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all skills by the number of postings that require them, with their average salary."""
    demand = (
        _read_job_skill_names(spark, data_dir)
        .distinct()
        .join(read_table(spark, data_dir, "job_postings_fact"), "job_id")
        .groupBy("skill_name")
        .agg(count("*").alias("job_count"), avg(SALARY_COLUMN).alias("avg_salary"))
    )
    skill_names = (
        read_table(spark, data_dir, "skills_dim").select("skill_name").distinct()
    )
    # The unpartitioned window is safe: it has one row per skill name, regardless of posting volume.
    rank = row_number().over(Window.orderBy(desc("job_count"), "skill_name"))
    skill_stats = skill_names.join(demand, "skill_name", "left").fillna(
        {"job_count": 0}
    )
    return skill_stats.withColumn("demand_rank", rank)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs in which each pair of skills co-occurs, along with each skill's job count."""
    job_skills = read_table(spark, data_dir, "skills_job_dim")
    pairs = co_occurrence(job_skills, "job_id", "skill_id")
    return pairs.toDF("skill_a", "skill_b", "shared_jobs", "jobs_a", "jobs_b")


def similar_jobs_by_skills(
    spark: SparkSession, data_dir: str, *, per_job: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Recommend the most similar jobs for each job, by Jaccard similarity of their skill sets.

    The search is approximate, so the results may miss a closer match.
    """
    job_skills = read_table(spark, data_dir, "skills_job_dim")
    similar_jobs = find_most_similar(
        job_skills, "job_id", "skill_id", per_job, min_similarity
    )
    return similar_jobs.toDF(
        "job_id", "place", "similar_job_id", "shared_skills", "similarity"
    )


def required_skills_by_location(
    spark: SparkSession, data_dir: str, *, skills: Sequence[str] = ("Python", "SQL")
) -> DataFrame:
    """Return the count and average salary, per location, of postings requiring all ``skills``."""
    matching_jobs = relational_divide(
        _read_job_skill_names(spark, data_dir), "job_id", "skill_name", skills
    )
    return (
        read_table(spark, data_dir, "job_postings_fact")
        .join(matching_jobs, "job_id", "left_semi")
        .groupBy("job_location")
        .agg(count("*").alias("posting_count"), mean_salary(0).alias("avg_salary"))
    )
