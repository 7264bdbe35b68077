SELECT email, count(*) AS record_count, min(employee_id) AS kept_employee_id,
       first(employee_name ORDER BY employee_id) AS kept_name
FROM employees
WHERE email IS NOT NULL
GROUP BY email
HAVING count(*) > 1
