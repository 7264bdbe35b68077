WITH loads AS (
    SELECT job_id, job_source, 1 AS load_no FROM job_postings_fact
    UNION ALL
    SELECT job_id, job_source, if(load_timestamp < TIMESTAMP '2024-03-01', 2, 3)
    FROM job_postings_feed
)
SELECT job_id, job_source,
       row_number() OVER (ORDER BY min(load_no), job_id, job_source NULLS FIRST) AS job_posting_pk,
       min(load_no) AS load_no
FROM loads
GROUP BY job_id, job_source
