SELECT job_id, job_title_short, job_posted_date, job_location,
       count(DISTINCT skill_id) AS skill_count
FROM job_postings_fact JOIN skills_job_dim USING (job_id)
GROUP BY ALL
HAVING skill_count >= 5
