SELECT company_industry, job_title_short, count(*) AS posting_count,
       avg(salary_year_avg) AS avg_salary, max(salary_year_avg) AS max_salary
FROM job_postings_feed JOIN company_dim USING (company_id)
GROUP BY ALL
