WITH paid AS (
    SELECT *, salary_year_avg AS salary FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
), buckets AS (
    SELECT 'quartile' AS scheme, ntile(4) OVER (ORDER BY salary) AS bucket, salary FROM paid
    UNION ALL
    SELECT 'remote_engineer_quartile', ntile(4) OVER (ORDER BY salary), salary
    FROM paid WHERE job_title_short = 'Data Engineer' AND job_work_from_home
    UNION ALL
    SELECT 'histogram',
           CASE WHEN salary < 0 THEN 0 WHEN salary >= 500000 THEN 21 ELSE salary // 25000 + 1 END,
           salary
    FROM paid
)
SELECT scheme, bucket::INT AS bucket, count(*) AS posting_count, min(salary) AS min_salary,
       max(salary) AS max_salary, round(avg(salary))::BIGINT AS avg_salary
FROM buckets
GROUP BY ALL
