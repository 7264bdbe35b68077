SELECT job_id, salary_year_avg, job_work_from_home,
       CASE WHEN salary_year_avg < 60000 THEN 'LOW'
            WHEN salary_year_avg <= 120000 THEN 'MID'
            WHEN salary_year_avg > 120000 THEN 'HIGH'
            ELSE 'UNKNOWN'
       END AS salary_range_category,
       CASE job_work_from_home WHEN true THEN 'remote' WHEN false THEN 'on_site'
       END AS job_work_location
FROM job_postings_fact
