SELECT origin, job_title_short, count(*) AS posting_count
FROM (
    SELECT 'fact' AS origin, job_title_short FROM job_postings_fact
    UNION ALL
    SELECT 'feed', job_title_short
    FROM job_postings_feed ANTI JOIN job_postings_fact USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
)
GROUP BY ALL
