WITH jobs AS (
    SELECT * FROM job_postings_feed
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
)
SELECT job_posted_date, job_work_from_home, count(*) AS posting_count,
       count(salary_year_avg) AS salary_count,
       round(100 * sum(salary_year_avg) / count(salary_year_avg)) / 100 AS avg_salary,
       round(100 * sum(sum(salary_year_avg)) OVER flag / sum(count(salary_year_avg)) OVER flag)
           / 100 AS period_avg_salary
FROM jobs
WHERE job_posted_date >= DATE '2024-03-01'
GROUP BY job_posted_date, job_work_from_home
WINDOW flag AS (PARTITION BY job_work_from_home)
