SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       md5(job_location || 'secret_salt') AS location_token
FROM job_postings_fact
