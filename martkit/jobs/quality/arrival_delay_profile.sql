WITH delays AS (
    SELECT job_source, (epoch_us(load_timestamp) - epoch_us(event_time)) // 1000000 AS delay
    FROM job_postings_feed
    WHERE event_time IS NOT NULL
)
SELECT job_source, count(*) AS message_count, avg(delay) AS avg_seconds,
       quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.95) AS p95_seconds,
       quantile_disc(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM delays
GROUP BY job_source
