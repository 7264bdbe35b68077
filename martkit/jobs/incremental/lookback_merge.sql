WITH taken AS (
    SELECT *
    FROM generate_series(DATE '2024-03-28', DATE '2024-03-31', INTERVAL 1 DAY) runs(run_date)
    JOIN job_postings_feed ON load_timestamp::DATE <= run_date
    WHERE run_date = DATE '2024-03-28' OR job_posted_date >= run_date - INTERVAL 2 DAYS
    QUALIFY row_number() OVER (
        PARTITION BY run_date, job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
)
SELECT job_id, job_title_short, salary_year_avg, job_work_from_home,
       first_value(job_posted_date) OVER (PARTITION BY job_id ORDER BY run_date) AS job_posted_date,
       job_location
FROM taken
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY run_date DESC) = 1
