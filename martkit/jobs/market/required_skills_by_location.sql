WITH links AS (FROM skills_job_dim JOIN skills_dim USING (skill_id))
SELECT job_location, count(*) AS posting_count, round(avg(salary_year_avg))::BIGINT AS avg_salary
FROM job_postings_fact
WHERE job_id IN (SELECT job_id FROM links WHERE skill_name = 'Python')
  AND job_id IN (SELECT job_id FROM links WHERE skill_name = 'SQL')
GROUP BY job_location
