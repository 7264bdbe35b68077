WITH staged AS (
    SELECT * FROM job_postings_feed
    WHERE job_posted_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_id, job_posted_date ORDER BY load_timestamp DESC, feed_id DESC) = 1
)
SELECT job_id, coalesce(f.job_title_short, s.job_title_short) AS job_title_short,
       CASE WHEN s.salary_year_avg > 500000 THEN 500000
            WHEN s.salary_year_avg >= 20000 THEN s.salary_year_avg
       END AS salary_year_avg,
       s.job_work_from_home, job_posted_date, s.job_location,
       if(s.salary_year_avg NOT BETWEEN 20000 AND 500000, 'outlier_cleaned', 'pass')
           AS validation_status
FROM staged s LEFT JOIN job_postings_fact f USING (job_id, job_posted_date)
UNION ALL
SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, NULL
FROM job_postings_fact ANTI JOIN staged USING (job_id, job_posted_date)
