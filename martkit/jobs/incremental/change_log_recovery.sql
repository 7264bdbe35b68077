WITH backup AS (
    SELECT * FROM job_postings_fact WHERE load_timestamp <= TIMESTAMP '2024-03-31 18:00'
), entries AS (
    SELECT * FROM job_change_log
    WHERE changed_at <= TIMESTAMP '2024-03-31 18:00'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, 'backup' AS origin
FROM backup b ANTI JOIN entries e ON b.job_id = e.job_id AND changed_at > load_timestamp
UNION ALL
SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, 'log'
FROM entries e ANTI JOIN backup b ON b.job_id = e.job_id AND changed_at <= load_timestamp
WHERE operation_type <> 'DELETE'
