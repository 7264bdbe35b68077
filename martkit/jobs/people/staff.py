"""Employee salary, email deduplication and reporting hierarchy jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from martkit.functions.columns import all_not_null
from martkit.operators.dedup import find_duplicates
from martkit.operators.graph import walk_hierarchy, walk_levels
from martkit.operators.joins import lookup_join
from martkit.operators.ranking import top_values_per_group
from martkit.plans.lineage import materialise
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

ENTRY_ROLE = "Data Analyst"
ADVANCED_ROLES = ("Senior", "Lead")


def department_top_earners(
    spark: SparkSession, data_dir: str, *, levels: int = 3
) -> DataFrame:
    """Return employees who earn one of the top ``levels`` distinct salaries in their department."""
    employees = read_table(spark, data_dir, "employees").where(
        all_not_null("department")
    )
    return top_values_per_group(employees, ["department"], "salary", levels).selectExpr(
        "employee_id", "department", "employee_name", "salary", "place AS salary_level"
    )


def manager_team_pay(
    spark: SparkSession, data_dir: str, *, min_reports: int = 5
) -> DataFrame:
    """Find managers with at least ``min_reports`` direct reports and count those who earn more."""
    employees = read_table(spark, data_dir, "employees")
    managers = employees.selectExpr(
        "employee_id AS manager_id",
        "employee_name AS manager_name",
        "salary AS manager_salary",
    )
    direct_reports = employees.where("manager_id != employee_id")
    return (
        lookup_join(
            direct_reports, managers, ["manager_id"], "inner", spread_by="employee_id"
        )
        .groupBy("manager_id", "manager_name")
        .agg(
            count("*").alias("direct_reports"),
            count_if(col("salary") > col("manager_salary")).alias(
                "better_paid_reports"
            ),
            F.max("salary").alias("top_report_salary"),
        )
        .where(col("direct_reports") >= min_reports)
    )


def repeated_emails(employees: DataFrame) -> DataFrame:
    """Return each duplicate email with the ID and name from its lowest-ID employee record."""
    return find_duplicates(
        employees.where(all_not_null("email")),
        ["email"],
        F.min("employee_id").alias("kept_employee_id"),
        min_by("employee_name", "employee_id").alias("kept_name"),
    )


def duplicate_emails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write employees deduplicated by email, keeping the lowest ID, and return the duplicates."""
    store = TableStore(spark, out_dir)
    employees = read_table(spark, data_dir, "employees")
    duplicates = store.table("repeated_emails").overwrite(repeated_emails(employees))
    store.table("cleaned_employees").overwrite(
        lookup_join(employees, duplicates, ["email"], spread_by="employee_id")
        .where("kept_employee_id IS NULL OR kept_employee_id = employee_id")
        .select(*employees.columns)
    )
    return duplicates


def org_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth and path from the root, or a status explaining their absence."""
    hierarchy = walk_hierarchy(
        read_table(spark, data_dir, "employees"), "employee_id", "manager_id"
    )
    return hierarchy.selectExpr(
        "employee_id",
        "status",
        "path[0] AS root_id",
        "array_size(path) AS depth",
        "array_join(path, '/') AS path",
    )


def career_ladder(spark: SparkSession, data_dir: str, *, levels: int = 5) -> DataFrame:
    """Traverse role transitions from entry-level analyst titles and count postings per title."""
    postings = read_table(spark, data_dir, "job_postings_fact")
    title_counts = materialise(
        postings.groupBy(col("job_title_short").alias("node")).count()
    )
    title = col("node")
    is_entry_level = title.contains(ENTRY_ROLE) & ~title.rlike("|".join(ADVANCED_ROLES))
    transitions = (
        read_table(spark, data_dir, "employees")
        .selectExpr("previous_job_title AS source", "job_title_short AS target")
        .distinct()
        .join(title_counts.selectExpr("node AS target"), "target", "left_semi")
    )
    return (
        walk_levels(
            transitions, title_counts.where(is_entry_level).select("node"), levels
        )
        .join(title_counts, "node")
        .selectExpr(
            "level AS ladder_level",
            "node AS job_title_short",
            "count AS postings_count",
        )
    )
