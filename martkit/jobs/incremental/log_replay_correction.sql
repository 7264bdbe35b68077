WITH jobs AS (
    SELECT * FROM job_postings_feed
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
), dates AS (
    SELECT DISTINCT job_title_short, job_posted_date AS metric_date,
           job_posted_date >= DATE '2024-01-01' AS recalculated
    FROM jobs
)
SELECT job_title_short, metric_date,
       avg(salary_year_avg * if(recalculated AND job_work_from_home, 1.2, 1))
           AS rolling_30d_avg_salary,
       recalculated
FROM dates JOIN jobs USING (job_title_short)
WHERE job_posted_date BETWEEN metric_date - 29 AND metric_date
GROUP BY job_title_short, metric_date, recalculated
