WITH asked AS (
    SELECT DISTINCT skill_name, p.job_id, salary_year_avg
    FROM skills_dim
    LEFT JOIN skills_job_dim links USING (skill_id)
    LEFT JOIN job_postings_fact p ON p.job_id = links.job_id
)
SELECT skill_name, count(job_id) AS job_count, avg(salary_year_avg) AS avg_salary,
       row_number() OVER (ORDER BY job_count DESC, skill_name)::INT AS demand_rank
FROM asked
GROUP BY skill_name
