WITH top_titles AS (
    SELECT company_id, job_title_short AS top_title
    FROM job_postings_fact
    GROUP BY company_id, job_title_short
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, job_title_short) = 1
)
SELECT company_id, company_name, count(job_id) AS total_postings,
       count(*) FILTER (job_title_short = 'Data Engineer') AS data_engineer_postings,
       bool_or(job_work_from_home) IS TRUE AS has_remote,
       avg(100 * job_work_from_home::INT) AS remote_pct, avg(salary_year_avg) AS avg_salary,
       top_title
FROM company_dim
LEFT JOIN job_postings_fact USING (company_id)
LEFT JOIN top_titles USING (company_id)
GROUP BY company_id, company_name, top_title
