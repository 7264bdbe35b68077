WITH checks AS (
    SELECT DISTINCT job_source, DATE '2024-01-01' + unnest(range(92))::INT AS check_date
    FROM (SELECT DISTINCT job_source FROM job_postings_feed WHERE job_source IS NOT NULL)
)
SELECT c.job_source, check_date, max(load_timestamp) AS latest_load,
       CASE WHEN latest_load IS NULL OR latest_load < check_date - INTERVAL 30 HOURS THEN 'error'
            WHEN latest_load < check_date - INTERVAL 18 HOURS THEN 'warn'
            ELSE 'pass'
       END AS freshness,
       count(DISTINCT job_id) FILTER (job_posted_date IN (check_date, check_date - 1))
           AS recent_jobs,
       CASE WHEN count(feed_id) = 0 THEN 'no_data'
            WHEN recent_jobs = 0 THEN 'stale'
            WHEN recent_jobs < 100 THEN 'low_volume'
            ELSE 'ok'
       END AS sla_status
FROM checks c
LEFT JOIN job_postings_feed f
    ON c.job_source = f.job_source AND load_timestamp <= check_date + INTERVAL 6 HOURS
GROUP BY c.job_source, check_date
