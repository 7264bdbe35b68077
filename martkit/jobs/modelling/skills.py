"""Model the many-to-many job-skill relationship as a bridge, a wide table, documents or triples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    concat,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from martkit.functions.text import folded, split_distinct_items
from martkit.jobs.common import (
    POSTING_COLUMNS_WITH_ID,
    SALARY_COLUMN,
    get_latest_per_job,
)
from martkit.operators.dimensions import node_name, to_triples
from martkit.operators.joins import lookup_join
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import POSTING_COLUMNS, read_table

REPORTING_VIEW = "job_postings_flat"


def skills_bridge_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode each job's latest comma-separated skill list into a job-skill bridge table.

    Skills missing from the dimension are kept with a null ``skill_id`` so they can be added later.
    """
    skill_lists = get_latest_per_job(
        read_table(spark, data_dir, "job_postings_feed"), ["job_skills"]
    )
    skill_ids = (
        read_table(spark, data_dir, "skills_dim")
        .groupBy(folded("skill_name").alias("skill_name"))
        .agg(F.min("skill_id").alias("skill_id"))
    )
    job_skills = skill_lists.select(
        "job_id", explode(split_distinct_items("job_skills")).alias("skill_name")
    )
    bridge = lookup_join(job_skills, skill_ids, ["skill_name"])
    return TableStore(spark, out_dir).table("job_skill_bridge").overwrite(bridge)


def flat_reporting_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one wide row per posting and skill, and register the ``job_postings_flat`` view."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    companies = read_table(spark, data_dir, "company_dim")
    job_skills = read_table(spark, data_dir, "skills_job_dim").distinct()
    denormalized = (
        lookup_join(postings, companies, ["company_id"], spread_by="job_id")
        .join(job_skills, "job_id", "left")
        .join(read_table(spark, data_dir, "skills_dim"), "skill_id", "left")
        .select(
            *POSTING_COLUMNS_WITH_ID,
            "company_name",
            concat("company_name", lit(" — "), "job_title_short").alias("job_label"),
            "skill_id",
            "skill_name",
            "skill_type",
        )
    )
    stored_df = TableStore(spark, out_dir).table(REPORTING_VIEW).overwrite(denormalized)
    stored_df.createOrReplaceTempView(REPORTING_VIEW)
    return stored_df


def denormalize_postings(
    postings: DataFrame, companies: DataFrame, job_skills: DataFrame, skills: DataFrame
) -> DataFrame:
    """Add a ``company`` struct and a ``skills`` array, sorted by skill ID, to each posting.

    Only skills present in the dimension are embedded, which bounds the document size.
    """
    company_structs = companies.select("company_id", struct("*").alias("company"))
    skill_lists = (
        job_skills.join(skills, "skill_id")
        .groupBy("job_id")
        .agg(sort_array(collect_set(struct("skill_id", "skill_name"))).alias("skills"))
    )
    return (
        lookup_join(postings, company_structs, ["company_id"], spread_by="job_id")
        .join(skill_lists, "job_id", "left")
        .select(
            *POSTING_COLUMNS_WITH_ID,
            "company",
            coalesce("skills", array()).alias("skills"),
        )
    )


def posting_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write postings as nested documents and return the high-salary remote Data Engineer jobs."""
    table_names = ("job_postings_fact", "company_dim", "skills_job_dim", "skills_dim")
    documents = denormalize_postings(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return (
        TableStore(spark, out_dir)
        .table("posting_documents")
        .overwrite(documents)
        .where("job_title_short = 'Data Engineer' AND job_work_from_home")
        .where("salary_year_avg > 100000")
        .select(
            "job_id",
            SALARY_COLUMN,
            "company.company_name",
            "company.company_industry",
            "company.company_size",
            size("skills").alias("skill_count"),
            array_join("skills.skill_name", ", ").alias("skill_list"),
        )
    )


def posting_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert postings and their company and skill relationships to triples for a graph store."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    job_skills = read_table(spark, data_dir, "skills_job_dim").distinct()
    job_node = node_name("job", "job_id")
    company_node = node_name("company", "company_id").alias("posted_by")
    skill_node = node_name("skill", "skill_id").alias("requires_skill")
    return to_triples(postings, job_node, [*POSTING_COLUMNS, company_node]).unionByName(
        to_triples(
            job_skills.join(postings, "job_id", "left_semi"), job_node, [skill_node]
        )
    )
