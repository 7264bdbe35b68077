SELECT job_id, job_posted_date, salary_year_avg < 30000 AS salary_potentially_unreliable,
       CASE WHEN salary_year_avg < 60000 THEN 'entry'
            WHEN salary_year_avg < 100000 THEN 'mid'
            WHEN salary_year_avg >= 100000 THEN 'senior'
       END AS salary_band,
       CASE WHEN salary_year_avg >= 150000 THEN 'Senior'
            WHEN salary_year_avg >= 100000 THEN 'Mid'
            WHEN salary_year_avg >= 60000 THEN 'Junior'
            ELSE 'Entry'
       END AS seniority_band,
       coalesce('$' || salary_year_avg, 'Not disclosed') AS salary_label,
       if(job_work_from_home, 1, 0) + if(salary_year_avg > 150000, 2, 0)
           + if(job_title_short ILIKE '%senior%', 4, 0) AS job_flags,
       job_flags IN (5, 7) AS remote_senior
FROM job_postings_fact
WHERE job_posted_date IS NOT NULL
