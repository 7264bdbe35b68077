SELECT partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(DISTINCT log_offset) FILTER (follows IS NULL) - 1 AS gaps,
       last_offset - first_offset + 1 - count(DISTINCT log_offset) AS missing_offsets,
       count(*) - count(DISTINCT log_offset) AS repeated_offsets
FROM job_postings_feed
LEFT JOIN (
    SELECT DISTINCT partition_id, log_offset + 1 AS log_offset, true AS follows
    FROM job_postings_feed
) USING (partition_id, log_offset)
GROUP BY partition_id
