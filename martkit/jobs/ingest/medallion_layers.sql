SELECT job_id, job_title_short,
       CASE WHEN salary_year_avg IS NULL THEN -1
            WHEN salary_year_avg BETWEEN 20000 AND 500000 THEN salary_year_avg
       END AS salary_year_avg_usd,
       job_work_from_home, job_posted_date, lower(trim(job_location, ' ')) AS job_location,
       CASE WHEN salary_year_avg IS NULL THEN 'Not Disclosed'
            WHEN salary_year_avg BETWEEN 20000 AND 500000 THEN 'Valid'
            ELSE 'Outlier'
       END AS salary_validity
FROM job_postings_fact
WHERE job_posted_date >= DATE '2023-01-01'
