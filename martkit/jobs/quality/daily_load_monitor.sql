WITH daily AS (
    SELECT day::DATE AS posting_date, count(job_id) AS row_count,
           lag(count(job_id)) OVER (ORDER BY day) AS previous_count,
           count(job_id) - count(salary_year_avg) AS null_salaries,
           count(*) FILTER (salary_year_avg = 0) AS zero_salaries,
           min(salary_year_avg) AS min_salary
    FROM generate_series(DATE '2021-12-31', DATE '2024-03-31', INTERVAL 1 DAY) days(day)
    LEFT JOIN job_postings_fact ON job_posted_date = day
    GROUP BY day
)
SELECT posting_date, row_count, previous_count, row_count < 100 AS low_count,
       100 * (previous_count - row_count) / nullif(previous_count, 0) AS pct_drop,
       CASE WHEN pct_drop > 30 THEN 'block' WHEN pct_drop > 20 THEN 'warn' ELSE 'ok'
       END AS volume_status,
       null_salaries, zero_salaries, min_salary,
       CASE WHEN null_salaries > 0.05 * row_count THEN 'nulls'
            WHEN zero_salaries > 0.02 * row_count THEN 'zeros'
            WHEN min_salary < 15000 THEN 'low_minimum'
            ELSE 'ok'
       END AS salary_status
FROM daily
WHERE posting_date >= DATE '2022-01-01'
