WITH marked AS (
    SELECT *, event_time >= lag(event_time) OVER place + INTERVAL 6 HOURS AS starts
    FROM job_postings_feed
    WHERE event_time IS NOT NULL AND job_location IS NOT NULL
    WINDOW place AS (PARTITION BY job_location ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY job_location ORDER BY event_time) AS burst
    FROM marked
)
SELECT job_location, min(event_time) AS session_start,
       max(event_time) + INTERVAL 6 HOURS AS session_end, count(*) AS postings_in_session,
       avg(salary_year_avg) AS avg_salary
FROM numbered
GROUP BY job_location, burst
