WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY skill_id) AS jobs
    FROM (SELECT DISTINCT * FROM skills_job_dim)
)
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS shared_jobs, a.jobs AS jobs_a,
       b.jobs AS jobs_b
FROM links a JOIN links b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
GROUP BY ALL
