SELECT if(job_posted_date < DATE '2024-01-01', 'archive', 'live') AS table_name,
       count(*) AS posting_count, avg(salary_year_avg) AS avg_salary,
       min(salary_year_avg) AS min_salary, max(salary_year_avg) AS max_salary
FROM job_postings_fact
GROUP BY table_name
