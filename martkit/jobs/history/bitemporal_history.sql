-- An entry's salary holds until the earliest effective date among the entries after it.
WITH entries AS (
    SELECT * FROM job_change_log
    QUALIFY row_number() OVER (PARTITION BY job_id, changed_at ORDER BY change_id DESC) = 1
), ends AS (
    SELECT e.change_id, e.job_id, e.salary_year_avg, e.effective_date AS valid_from,
           later.changed_at,
           min(if(later.change_id = e.change_id, DATE '9999-12-31', later.effective_date))
               OVER (PARTITION BY e.change_id ORDER BY later.changed_at) AS valid_to
    FROM entries e
    JOIN entries later ON later.job_id = e.job_id AND later.changed_at >= e.changed_at
    WHERE e.operation_type <> 'DELETE'
), beliefs AS (
    SELECT * EXCLUDE (changed_at), min(changed_at) AS transaction_from FROM ends GROUP BY ALL
)
SELECT job_id, salary_year_avg, valid_from, valid_to, transaction_from,
       lead(transaction_from) OVER (PARTITION BY change_id ORDER BY transaction_from)
           AS transaction_to
FROM beliefs
QUALIFY valid_from < valid_to OR valid_to = DATE '9999-12-31'
