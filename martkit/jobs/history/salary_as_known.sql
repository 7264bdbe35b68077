WITH beliefs AS (
    SELECT job_id, known, operation_type <> 'DELETE' AS existed,
           if(existed, salary_year_avg, NULL) AS salary
    FROM job_change_log
    JOIN (VALUES ('then'), ('now')) times(known)
        ON known = 'now' OR changed_at <= TIMESTAMP '2024-03-15'
    WHERE effective_date <= DATE '2024-03-15'
    QUALIFY row_number() OVER (
        PARTITION BY job_id, known ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT job_id, t.existed IS TRUE AS existed_then, t.salary AS salary_then,
       n.existed AS existed_now, n.salary AS salary_now,
       existed_then <> existed_now OR t.salary IS DISTINCT FROM n.salary AS corrected,
       coalesce(n.salary, salary_year_avg) AS salary_final
FROM (FROM beliefs WHERE known = 'now') n
LEFT JOIN (FROM beliefs WHERE known = 'then') t USING (job_id)
LEFT JOIN job_postings_fact USING (job_id)
