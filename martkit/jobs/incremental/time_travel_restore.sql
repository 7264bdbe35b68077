WITH earlier AS (
    SELECT * FROM job_change_log
    WHERE changed_at <= TIMESTAMP '2024-03-09 23:59'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND operation_type <> 'DELETE'
), present AS (
    SELECT * FROM job_change_log
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND operation_type <> 'DELETE'
)
SELECT job_id,
       CASE WHEN o.job_id IS NULL THEN 'added' WHEN n.job_id IS NULL THEN 'removed' ELSE 'changed'
       END AS diff_type,
       o.salary_year_avg AS old_salary, n.salary_year_avg AS new_salary,
       o.job_location AS old_location, n.job_location AS new_location
FROM earlier o FULL JOIN present n USING (job_id)
WHERE o.job_id IS DISTINCT FROM n.job_id
   OR o.job_title_short IS DISTINCT FROM n.job_title_short
   OR o.salary_year_avg IS DISTINCT FROM n.salary_year_avg
   OR o.job_work_from_home IS DISTINCT FROM n.job_work_from_home
   OR o.job_posted_date IS DISTINCT FROM n.job_posted_date
   OR o.job_location IS DISTINCT FROM n.job_location
