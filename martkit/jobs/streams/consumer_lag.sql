WITH committed AS (
    SELECT partition_id,
           coalesce(max(log_offset) FILTER (load_timestamp < TIMESTAMP '2024-03-30'), -1)
               AS committed_offset
    FROM job_postings_feed
    GROUP BY partition_id
)
SELECT partition_id, committed_offset, max(log_offset) AS end_offset,
       max(log_offset) - committed_offset AS offset_lag,
       count(*) FILTER (log_offset > committed_offset) AS resumed_rows,
       avg(salary_year_avg) FILTER (log_offset > committed_offset) AS resumed_avg_salary
FROM job_postings_feed JOIN committed USING (partition_id)
GROUP BY partition_id, committed_offset
