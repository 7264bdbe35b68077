WITH RECURSIVE snapshots AS (
    SELECT step, job_id, {job_title_short: job_title_short, job_location: job_location,
                          valid_from: load_timestamp} AS incoming
    FROM (VALUES (1, TIMESTAMP '2024-02-01'), (2, TIMESTAMP '2024-03-01'),
                 (3, TIMESTAMP '2024-04-01')) times(step, taken_at)
    JOIN job_postings_feed ON load_timestamp < taken_at
    QUALIFY row_number() OVER (
        PARTITION BY step, job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
), open_versions AS (
    SELECT 0 AS step, unnest(['timestamp', 'check']) AS strategy, job_id,
           {job_title_short: job_title_short, job_location: job_location,
            valid_from: load_timestamp} AS held
    FROM job_postings_fact FULL JOIN (SELECT DISTINCT job_id FROM snapshots) USING (job_id)
    UNION ALL
    SELECT o.step + 1, strategy, o.job_id,
           if(incoming.valid_from > coalesce(held.valid_from, TIMESTAMP '-infinity')
              AND (strategy = 'timestamp' OR held.valid_from IS NULL
                   OR incoming.job_title_short IS DISTINCT FROM held.job_title_short
                   OR incoming.job_location IS DISTINCT FROM held.job_location), incoming, held)
    FROM open_versions o LEFT JOIN snapshots s ON s.job_id = o.job_id AND s.step = o.step + 1
    WHERE o.step < 3
), versions AS (
    SELECT DISTINCT strategy, job_id, held.* FROM open_versions WHERE held.valid_from IS NOT NULL
)
SELECT *, lead(valid_from) OVER (PARTITION BY strategy, job_id ORDER BY valid_from) AS valid_to
FROM versions
