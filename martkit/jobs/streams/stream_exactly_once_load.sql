SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, feed_id
FROM job_postings_feed
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY feed_id) = 1
