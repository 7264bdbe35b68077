"""Jobs that extract and aggregate the semi-structured JSON and nested arrays in job postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    map_contains_key,
    posexplode,
    when,
)

from martkit.functions.columns import is_true, all_not_null
from martkit.functions.documents import (
    json_array,
    json_field,
    json_string,
    json_strings,
    set_json_field,
    with_parsed_json,
)
from martkit.jobs.common import SALARY_COLUMN, mean_salary
from martkit.operators.ranking import top_n_per_group
from martkit.plans.lineage import materialise
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table


def job_details_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract frequently queried JSON fields into typed columns, and mark documents as reviewed."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    details = col("details")
    is_object = isnotnull(details)
    reviewed_json = set_json_field(col("job_details"), "reviewed", True)
    extracted = with_parsed_json(postings, "job_details", "details").select(
        "job_id",
        is_object.alias("is_object"),
        json_string(details["company_name"]).alias("company_name"),
        json_string(json_field(details["location"], "city")).alias("city"),
        when(is_object, is_true(details["remote"].cast("string") == "true")).alias(
            "is_remote"
        ),
        map_contains_key(details, "skills").alias("has_skills"),
        array_size(json_array(details["skills"])).alias("skill_count"),
        when(is_object, reviewed_json).alias("reviewed_details"),
    )
    return TableStore(spark, out_dir).table("job_details").overwrite(extracted)


def nested_skill_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job count and average salary per skill, for both the typed and JSON skill arrays."""
    salaried_postings = read_table(spark, data_dir, "job_postings_fact").where(
        all_not_null(SALARY_COLUMN)
    )
    parsed = with_parsed_json(
        salaried_postings, "job_details", "details", "struct<skills: variant>"
    )
    skills_by_origin = create_map(
        lit("required_skills"),
        col("required_skills.skill_name"),
        lit("job_details"),
        json_strings(col("details.skills")),
    )
    return (
        parsed.select(SALARY_COLUMN, explode(skills_by_origin).alias("origin", "names"))
        .withColumn("skill_name", explode(array_distinct("names")))
        .where(all_not_null("skill_name"))
        .groupBy("origin", "skill_name")
        .agg(count("*").alias("job_count"), mean_salary(2).alias("avg_salary"))
    )


def company_top_benefits(
    spark: SparkSession, data_dir: str, *, places: int = 2
) -> DataFrame:
    """Return each company's most mentioned benefits and its count of postings offering remote."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    schema = "struct<company_name: variant, benefits: variant>"
    posting_benefits = with_parsed_json(
        postings, "job_details", "details", schema
    ).select(
        json_string(col("details.company_name")).alias("company_name"),
        json_strings(col("details.benefits")).alias("benefits"),
    )
    is_first_remote = col("position") + 1 == col("remote_at")
    # Materialise the counts, which feed both sides of the join below, so the JSON is parsed once.
    benefit_counts = materialise(
        posting_benefits.where(all_not_null("company_name"))
        .withColumn("remote_at", array_position("benefits", "remote"))
        .select(
            "company_name",
            "remote_at",
            posexplode("benefits").alias("position", "benefit"),
        )
        .groupBy("company_name", "benefit")
        .agg(
            count("*").alias("mentions"),
            count_if(is_first_remote).alias("postings_with_remote"),
        )
    )
    remote_counts = benefit_counts.where("benefit = 'remote'").select(
        "company_name", "postings_with_remote"
    )
    return (
        top_n_per_group(
            benefit_counts, ["company_name"], [desc("mentions"), "benefit"], places
        )
        .select("company_name", "place", "benefit", "mentions")
        .join(remote_counts, "company_name", "left")
        .fillna({"postings_with_remote": 0})
    )
