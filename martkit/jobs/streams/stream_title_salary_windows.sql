WITH windows AS (
    SELECT 'hour' AS window_kind, date_trunc('hour', event_time) AS window_start, *
    FROM job_postings_feed
    UNION ALL
    SELECT 'week', (event_time::DATE - unnest(range(7))::INT)::TIMESTAMP, * FROM job_postings_feed
)
SELECT window_kind, window_start, job_title_short, count(*) AS posting_count,
       avg(salary_year_avg) AS avg_salary
FROM windows
WHERE event_time IS NOT NULL
GROUP BY ALL
