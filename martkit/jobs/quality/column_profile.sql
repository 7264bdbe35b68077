WITH profiled AS (
    SELECT job_id, company_id, job_title_short, salary_year_avg, job_work_from_home,
           job_posted_date, job_location, salary_currency, job_source, job_title
    FROM job_postings_fact
), summaries AS (
    SELECT {data_type: replace(lower(typeof(min(COLUMNS(*)))), 'varchar', 'string'),
            null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR,
            max_value: max(COLUMNS(*))::VARCHAR}
    FROM profiled
), profiles AS (
    SELECT column_name, summary.*
    FROM (UNPIVOT summaries ON COLUMNS(*) INTO NAME column_name VALUE summary)
)
SELECT *, (
    SELECT arg_min(type_name, bits)
    FROM (VALUES ('tinyint', 7), ('smallint', 15), ('int', 31), ('bigint', 63)) t(type_name, bits)
    WHERE data_type = 'bigint'
      AND TRY_CAST(min_value AS BIGINT) >= -(1::HUGEINT << bits)
      AND TRY_CAST(max_value AS BIGINT) < (1::HUGEINT << bits)
) AS narrowest_type
FROM profiles
