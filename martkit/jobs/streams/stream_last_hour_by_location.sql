WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTES, event_time) + to_minutes(unnest(range(5, 61, 5)))
               AS window_end,
           if(job_work_from_home, 'Remote', job_location) AS location, salary_year_avg
    FROM job_postings_feed
    WHERE salary_year_avg IS NOT NULL AND load_timestamp <= event_time + INTERVAL 15 MINUTES
)
SELECT window_end, location, count(*) AS posting_count,
       round(100 * sum(salary_year_avg) / count(*)) / 100 AS avg_salary
FROM windows
GROUP BY ALL
