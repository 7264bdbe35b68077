WITH days AS (
    SELECT job_location, job_posted_date AS day, count(*) AS postings
    FROM job_postings_fact
    WHERE job_location IS NOT NULL AND job_posted_date IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT d.*, d.postings > eve.postings AS rose,
           max(d.day) FILTER (eve.day IS NULL) OVER (PARTITION BY d.job_location ORDER BY d.day)
               AS island_start
    FROM days d LEFT JOIN days eve ON eve.job_location = d.job_location AND eve.day = d.day - 1
)
SELECT job_location, island_start, max(day) AS island_end, count(*)::INT AS consecutive_days,
       sum(postings)::BIGINT AS total_postings, count(*) FILTER (rose)::INT AS rising_days
FROM marked
GROUP BY ALL
