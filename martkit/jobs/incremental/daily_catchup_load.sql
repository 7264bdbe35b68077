WITH target AS (
    SELECT * FROM job_postings_feed
    QUALIFY row_number() OVER (
        PARTITION BY job_id, job_posted_date ORDER BY load_timestamp DESC, feed_id DESC) = 1
)
SELECT day::DATE AS posting_date, count(job_id) AS total_postings,
       round(100 * sum(salary_year_avg) / count(salary_year_avg)) / 100 AS avg_salary,
       round(1000 * count(*) FILTER (job_work_from_home) / nullif(count(job_id), 0)) / 10
           AS pct_remote
FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days(day)
LEFT JOIN target ON job_posted_date = day
GROUP BY day
