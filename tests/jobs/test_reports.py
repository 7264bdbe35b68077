import re

import pytest

from martkit.jobs import people, salaries, text
from martkit.sources.warehouse import read_table
from tests.support import assert_same_rows, get_physical_plan


def test_email_deduplication_keeps_first_record_and_null_emails(
    spark, awkward_dir, store
):
    people.duplicate_emails(spark, awkward_dir, store.root)
    seen_emails, expected = set(), []
    for record in sorted(read_table(spark, awkward_dir, "employees").collect()):
        if record.email is None or record.email not in seen_emails:
            expected.append(record)
        seen_emails.add(record.email)
    assert_same_rows(store.table("cleaned_employees").read(), expected)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            salaries.monthly_salary_pivot,
            "GreaterThanOrEqual(job_posted_date,2023-01-01)",
        ),
        (salaries.month_over_month_salary, "IsNotNull(salary_year_avg)"),
        (
            text.posting_calendar_fields,
            "GreaterThanOrEqual(job_posted_date,2024-03-01)",
        ),
        (people.strict_funnel, "EqualTo(event_type,interview)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, awkward_dir, job, pushed):
    assert pushed in get_physical_plan(job(spark, awkward_dir))


def test_exact_percentiles_use_single_scan_with_column_pruning(spark, awkward_dir):
    report_df = salaries.median_salary_by_title(spark, awkward_dir)
    report_df.collect()
    plan = get_physical_plan(report_df)
    assert plan.partition("== Initial Plan ==")[0].count("Scan parquet") == 1
    read_schemas = set(re.findall("ReadSchema: (.*)", plan))
    assert read_schemas == {"struct<job_title_short:string,salary_year_avg:bigint>"}
