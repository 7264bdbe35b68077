WITH RECURSIVE chains AS (
    SELECT employee_id, if(manager_id IS NULL, 'rooted', 'orphan') AS status,
           if(manager_id IS NULL, [employee_id], NULL) AS ids
    FROM employees e
    WHERE NOT EXISTS (FROM employees m WHERE m.employee_id = e.manager_id)
    UNION ALL
    SELECT e.employee_id, status, if(status = 'rooted', list_append(ids, e.employee_id), NULL)
    FROM chains JOIN employees e ON e.manager_id = chains.employee_id
)
SELECT employee_id, coalesce(status, 'cycle') AS status, ids[1] AS root_id, len(ids)::INT AS depth,
       array_to_string(ids, '/') AS path
FROM employees LEFT JOIN chains USING (employee_id)
