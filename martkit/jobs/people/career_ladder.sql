WITH RECURSIVE ladder AS (
    SELECT 1 AS ladder_level, job_title_short
    FROM job_postings_fact
    WHERE job_title_short LIKE '%Data Analyst%'
      AND job_title_short NOT LIKE '%Senior%' AND job_title_short NOT LIKE '%Lead%'
    UNION
    SELECT ladder_level + 1, e.job_title_short
    FROM ladder JOIN employees e ON previous_job_title = ladder.job_title_short
    WHERE ladder_level < 5 AND e.job_title_short IN (SELECT job_title_short FROM job_postings_fact)
)
SELECT ladder_level, job_title_short, count(*) AS postings_count
FROM ladder JOIN job_postings_fact USING (job_title_short)
GROUP BY ALL
