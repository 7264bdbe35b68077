WITH applied AS (
    SELECT job_title_short, count(*) AS applications, avg(salary_year_avg) AS applied_salary
    FROM (SELECT DISTINCT * FROM candidate_events WHERE event_type = 'apply')
    JOIN job_postings_fact USING (job_id)
    GROUP BY job_title_short
)
SELECT job_title_short, count(*) AS posting_count, coalesce(applications, 0) AS application_count,
       avg(salary_year_avg) AS avg_salary, applied_salary
FROM job_postings_fact LEFT JOIN applied USING (job_title_short)
GROUP BY ALL
