SELECT job_title_short, count(*) AS posting_count,
       round(avg(salary_year_avg))::BIGINT AS avg_salary_year,
       round(1000 * count(*) FILTER (job_work_from_home) / count(*)) / 10 AS pct_remote,
       DATE '2024-03-31' AS metric_date
FROM job_postings_fact
WHERE job_posted_date >= DATE '2024-01-01' AND salary_year_avg BETWEEN 30000 AND 500000
GROUP BY job_title_short
