WITH texts AS (
    SELECT dataset_name,
           concat_ws('|', job_id, coalesce(job_title_short, '<null>'),
                     coalesce(salary_year_avg::VARCHAR, '<null>'),
                     coalesce(job_work_from_home::VARCHAR, '<null>'),
                     coalesce(job_posted_date::VARCHAR, '<null>'),
                     coalesce(job_location, '<null>')) AS line
    FROM (SELECT 'job_postings_fact' AS dataset_name, * FROM job_postings_fact
          UNION ALL BY NAME
          SELECT 'job_postings_feed' AS dataset_name, * FROM job_postings_feed)
)
SELECT dataset_name, count(line) AS row_count,
       coalesce(sum(('0x' || md5(line)[:15])::BIGINT) % (1::BIGINT << 60), 0)::BIGINT
           AS version_hash
FROM (VALUES ('job_postings_fact'), ('job_postings_feed')) datasets(dataset_name)
LEFT JOIN texts USING (dataset_name)
GROUP BY dataset_name
