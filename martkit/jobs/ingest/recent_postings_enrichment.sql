SELECT job_id, job_title_short,
       coalesce(salary_year_avg, median(salary_year_avg) OVER (PARTITION BY job_title_short))
           AS salary_year_avg_imputed,
       job_posted_date, job_location, if(job_work_from_home, 1, 0) AS is_remote_eligible
FROM job_postings_fact
WHERE job_posted_date >= DATE '2024-03-24'
