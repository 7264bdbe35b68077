WITH entries AS (
    SELECT * FROM job_change_log
    QUALIFY row_number() OVER (PARTITION BY job_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT job_id, salary_year_avg, effective_date AS valid_from
FROM entries
WHERE effective_date <= DATE '2024-02-15' AND changed_at <= TIMESTAMP '2024-03-15'
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC) = 1
    AND operation_type <> 'DELETE'
