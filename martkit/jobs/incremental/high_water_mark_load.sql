WITH runs(run_no, seen_before, sees_before) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-02-01'),
           (2, TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-01'),
           (3, TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-01'),
           (4, TIMESTAMP '2024-03-01', TIMESTAMP 'infinity')
)
SELECT run_no, count(*) FILTER (load_timestamp >= seen_before) AS rows_loaded,
       count(feed_id) AS target_rows, count(DISTINCT job_id) AS target_jobs,
       coalesce(max(load_timestamp), TIMESTAMP '2024-01-01') AS mark_after
FROM runs
LEFT JOIN job_postings_feed
    ON load_timestamp > TIMESTAMP '2024-01-01' AND load_timestamp < sees_before
GROUP BY run_no
