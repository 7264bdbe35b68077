WITH months AS (
    SELECT job_title_short, date_trunc('month', job_posted_date)::DATE AS month_start,
           count(*) AS posting_count,
           (round(100 * sum(salary_year_avg) / count(*))::HUGEINT * 0.01)::DECIMAL(22, 2)
               AS avg_salary
    FROM job_postings_fact
    WHERE salary_year_avg IS NOT NULL AND job_posted_date IS NOT NULL
    GROUP BY ALL
)
SELECT job_title_short, month_start, posting_count,
       sum(posting_count) OVER title::BIGINT AS running_total, avg_salary,
       lag(avg_salary) OVER title AS prior_month_salary,
       (avg_salary - prior_month_salary)::DECIMAL(22, 2) AS mom_change
FROM months
WINDOW title AS (PARTITION BY job_title_short ORDER BY month_start)
