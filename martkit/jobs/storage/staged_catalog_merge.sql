WITH staged AS (
    SELECT *, if(load_timestamp < TIMESTAMP '2024-03-01', 1, 2) AS run
    FROM job_postings_feed
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY job_id, run)
), states AS (
    SELECT *, 0 AS run FROM job_postings_fact UNION ALL BY NAME SELECT * FROM staged
)
SELECT job_id, job_title_short,
       first_value(salary_year_avg) OVER (PARTITION BY job_id ORDER BY run DESC) AS salary_year_avg,
       job_work_from_home, job_posted_date, job_location
FROM states
QUALIFY run = min(run) OVER (PARTITION BY job_id)
