SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, load_timestamp
FROM (FROM job_postings_fact UNION ALL BY NAME FROM job_postings_feed)
QUALIFY row_number() OVER (
    PARTITION BY job_id, job_posted_date ORDER BY load_timestamp DESC, feed_id DESC NULLS FIRST) = 1
