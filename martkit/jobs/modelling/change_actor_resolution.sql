SELECT DISTINCT change_id, if(actor_type = 'company', actor_id, NULL) AS company_id,
       if(actor_type = 'employee', actor_id, NULL) AS employee_id,
       CASE actor_type WHEN 'company' THEN company_name WHEN 'employee' THEN employee_name
       END AS actor_name,
       CASE actor_type
           WHEN 'company' THEN if(c.company_id IS NULL, 'orphan', 'resolved')
           WHEN 'employee' THEN if(e.employee_id IS NULL, 'orphan', 'resolved')
           ELSE 'untyped'
       END AS resolution
FROM job_change_log
LEFT JOIN company_dim c ON actor_id = c.company_id
LEFT JOIN employees e ON actor_id = e.employee_id
