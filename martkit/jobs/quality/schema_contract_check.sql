WITH agreed(column_name, agreed_type) AS (
    VALUES ('job_id', 'BIGINT'), ('job_title_short', 'VARCHAR'), ('job_work_from_home', 'BOOLEAN'),
           ('job_posted_date', 'DATE'), ('salary_year_avg', 'DECIMAL(10,2)'),
           ('salary_currency', 'VARCHAR')
), findings AS (
    SELECT column_name, 'type' AS rule,
           (column_type IS DISTINCT FROM agreed_type)::BIGINT AS violations
    FROM agreed LEFT JOIN (DESCRIBE job_postings_feed) USING (column_name)
    UNION ALL
    SELECT unnest(['job_id', 'job_title_short', 'job_work_from_home', 'job_posted_date']),
           'not_null',
           count(*) - unnest([count(job_id), count(job_title_short), count(job_work_from_home),
                              count(job_posted_date)])
    FROM job_postings_feed
    UNION ALL
    SELECT 'job_id', 'unique', count(*) - count(DISTINCT job_id) FROM job_postings_feed
    UNION ALL
    SELECT 'salary_year_avg', 'range', count(*)
    FROM job_postings_feed WHERE salary_year_avg NOT BETWEEN 20000 AND 500000
    UNION ALL
    SELECT 'load_timestamp', 'freshness', if(max(load_timestamp) >= TIMESTAMP '2024-03-31', 0, 1)
    FROM job_postings_feed
)
SELECT *, violations = 0 AS passed FROM findings
