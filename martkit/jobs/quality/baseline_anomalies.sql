WITH days AS (
    SELECT job_source, DATE '2023-12-18' + unnest(range(105))::INT AS load_date
    FROM (SELECT DISTINCT job_source FROM job_postings_feed WHERE job_source IS NOT NULL)
), counts AS (
    SELECT d.job_source, load_date, count(feed_id) AS row_count
    FROM days d
    LEFT JOIN job_postings_feed f
        ON d.job_source = f.job_source AND load_timestamp::DATE = load_date
    GROUP BY ALL
)
SELECT *, avg(row_count) OVER baseline AS baseline_mean,
       stddev_samp(row_count) OVER baseline AS baseline_stddev,
       CASE WHEN row_count > baseline_mean + 3 * baseline_stddev THEN 'high'
            WHEN row_count < baseline_mean - 3 * baseline_stddev THEN 'low'
            ELSE 'normal'
       END AS status
FROM counts
WINDOW baseline AS (
    PARTITION BY job_source ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY load_date >= DATE '2024-01-15'
