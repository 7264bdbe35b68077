SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, changed_at,
       CASE WHEN operation_type = 'DELETE' THEN 'deleted'
            WHEN job_id IN (SELECT job_id FROM job_postings_fact) THEN 'updated'
            ELSE 'new'
       END AS change_type,
       count(DISTINCT change_id) OVER (PARTITION BY job_id) - 1 AS superseded
FROM job_change_log
WHERE changed_at > TIMESTAMP '2024-03-01' AND changed_at <= TIMESTAMP '2024-03-31'
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) = 1
