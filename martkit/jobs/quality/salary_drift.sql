WITH daily AS (
    SELECT job_posted_date, median(salary_year_avg) AS median_salary,
           quantile_cont(salary_year_avg, 0.95) AS p95_salary,
           (count(*) - count(salary_year_avg)) / count(*) AS null_share
    FROM job_postings_fact
    WHERE job_posted_date IS NOT NULL
    GROUP BY job_posted_date
)
SELECT d.*, w.median_salary AS week_ago_median,
       (d.median_salary::DECIMAL(22, 1) < 0.8 * w.median_salary::DECIMAL(22, 1)) IS TRUE
           AS median_alert,
       d.null_share > 0.1 AS null_alert
FROM daily d LEFT JOIN daily w ON w.job_posted_date = d.job_posted_date - 7
