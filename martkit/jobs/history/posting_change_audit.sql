WITH images AS (
    SELECT DISTINCT change_id, job_id, changed_at,
           if(actor_type = 'company', actor_id, NULL) AS company_id,
           if(actor_type = 'employee', actor_id, NULL) AS employee_id,
           if(operation_type = 'DELETE', NULL, job_title_short) AS title,
           if(operation_type = 'DELETE', NULL, salary_year_avg) AS salary,
           if(operation_type = 'DELETE', NULL, job_work_from_home) AS remote,
           if(operation_type = 'DELETE', NULL, job_posted_date) AS posted,
           if(operation_type = 'DELETE', NULL, job_location) AS place,
           if(remote, 1, 0) + if(salary > 150000, 2, 0) + if(title ILIKE '%senior%', 4, 0) AS flags
    FROM job_change_log
)
SELECT change_id, job_id, changed_at,
       list_filter([
           if(title IS DISTINCT FROM lag(title) OVER job, 'job_title_short', NULL),
           if(salary IS DISTINCT FROM lag(salary) OVER job, 'salary_year_avg', NULL),
           if(remote IS DISTINCT FROM lag(remote) OVER job, 'job_work_from_home', NULL),
           if(posted IS DISTINCT FROM lag(posted) OVER job, 'job_posted_date', NULL),
           if(place IS DISTINCT FROM lag(place) OVER job, 'job_location', NULL)
       ], lambda name: name IS NOT NULL) AS changed_columns,
       xor(flags, lag(flags, 1, 0) OVER job) AS toggled_flags,
       lag(salary, 3, 0) OVER job AS salary_3_back,
       lead(changed_at) OVER job AS next_changed_at,
       company_id, employee_id,
       (company_id IS NULL) != (employee_id IS NULL) AS attributed
FROM images
WINDOW job AS (PARTITION BY job_id ORDER BY changed_at, change_id)
