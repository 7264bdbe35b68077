SELECT employee_id, department, employee_name, salary,
       dense_rank() OVER (PARTITION BY department ORDER BY salary DESC)::INT AS salary_level
FROM employees
WHERE department IS NOT NULL AND salary IS NOT NULL
QUALIFY salary_level <= 3
