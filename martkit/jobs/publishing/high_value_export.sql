SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date, job_location,
       (salary_year_avg >= 120000 AND job_work_from_home) IS TRUE AS is_high_value_posting,
       CASE WHEN salary_year_avg >= 120000 THEN 'above_threshold'
            WHEN salary_year_avg >= 80000 THEN 'mid_range'
            ELSE 'entry_level'
       END AS salary_band,
       DATE '2024-03-31' AS model_refresh_date
FROM job_postings_fact
WHERE job_posted_date >= DATE '2024-03-30'
