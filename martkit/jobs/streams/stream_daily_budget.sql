WITH timed AS (
    SELECT *, load_timestamp > event_time + INTERVAL 3 HOURS AS late
    FROM job_postings_feed
    WHERE event_time IS NOT NULL
)
SELECT event_time::DATE AS window_day, job_location, count(*) FILTER (NOT late) AS posting_count,
       sum(salary_year_avg) FILTER (NOT late)::BIGINT AS total_salary_budget,
       count(*) FILTER (late) AS late_count,
       sum(salary_year_avg) FILTER (late)::BIGINT AS late_salary
FROM timed
GROUP BY ALL
