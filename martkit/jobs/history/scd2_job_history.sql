WITH entries AS (
    SELECT *, if(operation_type = 'DELETE', 'deleted',
                 json_array(job_title_short, salary_year_avg, job_work_from_home,
                            job_location)::VARCHAR) AS state
    FROM job_change_log
    QUALIFY row_number() OVER (PARTITION BY job_id, changed_at ORDER BY change_id DESC) = 1
), changes AS (
    SELECT * FROM entries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_id ORDER BY changed_at)
), spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY job_id ORDER BY changed_at) AS valid_to
    FROM changes
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY changed_at)::INT AS version_no,
       job_title_short, salary_year_avg, job_work_from_home, job_location,
       changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans
WHERE state <> 'deleted'
