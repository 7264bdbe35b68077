SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date, job_location,
       job_title, job_description
FROM job_postings_fact
