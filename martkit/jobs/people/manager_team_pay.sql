SELECT m.employee_id AS manager_id, m.employee_name AS manager_name, count(*) AS direct_reports,
       count(*) FILTER (e.salary > m.salary) AS better_paid_reports,
       max(e.salary) AS top_report_salary
FROM employees m JOIN employees e ON e.manager_id = m.employee_id AND e.employee_id <> m.employee_id
GROUP BY m.employee_id, m.employee_name
HAVING count(*) >= 5
