SELECT if(job_posted_date BETWEEN DATE '2022-01-01' AND DATE '2024-03-31',
          year(job_posted_date) || '_q' || quarter(job_posted_date), 'rejected') AS partition_name,
       count(*) AS row_count, min(job_posted_date) AS min_date, max(job_posted_date) AS max_date,
       min(salary_year_avg) AS min_salary, max(salary_year_avg) AS max_salary
FROM job_postings_fact
GROUP BY partition_name
