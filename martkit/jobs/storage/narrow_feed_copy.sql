SELECT column_name,
       CASE WHEN min(value) >= -128 AND max(value) <= 127 THEN 'tinyint'
            WHEN min(value) >= -32768 AND max(value) <= 32767 THEN 'smallint'
            WHEN min(value) >= -2147483648 AND max(value) <= 2147483647 THEN 'int'
            ELSE 'bigint'
       END AS data_type,
       min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value
FROM (DESCRIBE job_postings_feed)
LEFT JOIN (
    UNPIVOT job_postings_feed
    ON feed_id, partition_id, log_offset, job_id, company_id, salary_year_avg
    INTO NAME column_name VALUE value
) USING (column_name)
WHERE column_type = 'BIGINT'
GROUP BY column_name
