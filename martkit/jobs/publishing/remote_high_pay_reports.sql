WITH postings AS (FROM job_postings_fact WHERE job_work_from_home AND salary_year_avg > 120000)
SELECT 'by_title' AS report, job_title_short AS group_value, count(*) AS posting_count,
       NULL AS avg_salary
FROM postings GROUP BY job_title_short
UNION ALL
SELECT 'by_location', job_location, NULL, avg(salary_year_avg) FROM postings GROUP BY job_location
