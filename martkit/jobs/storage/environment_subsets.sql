WITH postings AS (
    SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
           job_location
    FROM job_postings_fact
)
SELECT 'staging' AS environment, * FROM postings WHERE job_posted_date >= DATE '2024-01-01'
UNION ALL
(SELECT 'dev', * FROM postings WHERE job_posted_date >= DATE '2024-03-01'
 ORDER BY job_id LIMIT 100000)
