SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, company_industry AS job_industry
FROM job_postings_feed LEFT JOIN company_dim USING (company_id)
WHERE job_posted_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
UNION ALL
SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, NULL
FROM job_postings_fact
WHERE (job_posted_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31') IS NOT TRUE
