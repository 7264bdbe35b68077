WITH counts AS (
    SELECT count(*) - count(DISTINCT job_id) AS job_id_unique,
           count(*) - count(job_title_short) AS title_not_null,
           count(*) - count(job_work_from_home) AS remote_not_null,
           count(*) FILTER (salary_year_avg <= 0) AS salary_positive,
           count(*) FILTER (salary_year_avg NOT BETWEEN 20000 AND 500000) AS salary_range,
           count(*) FILTER (job_posted_date > DATE '2024-03-31') AS date_not_future,
           count(*) FILTER (salary_currency NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD', 'CHF'))
               AS currency_accepted,
           (SELECT count(company_id) FROM job_postings_fact
            ANTI JOIN company_dim USING (company_id)) AS company_exists,
           (SELECT count(*) - count(DISTINCT (job_id, skill_id)) FROM skills_job_dim)
               AS bridge_grain,
           (SELECT count(*) FROM skills_job_dim ANTI JOIN job_postings_fact USING (job_id))
               AS bridge_job_exists,
           (SELECT count(*) FROM skills_job_dim ANTI JOIN skills_dim USING (skill_id))
               AS bridge_skill_exists
    FROM job_postings_fact
)
SELECT *, failing_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failing_rows)
