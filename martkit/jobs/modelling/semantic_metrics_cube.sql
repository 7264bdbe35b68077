SELECT job_location, job_work_from_home, grouping(job_location)::INT AS is_location_total,
       grouping(job_work_from_home)::INT AS is_remote_total, count(*) AS posting_count,
       round(100 * sum(salary_year_avg) FILTER (salary_year_avg > 0)
             / count(*) FILTER (salary_year_avg > 0)) / 100 AS avg_salary,
       median(salary_year_avg) AS median_salary, max(job_posted_date) AS latest_posting_date
FROM job_postings_fact
WHERE salary_year_avg IS NOT NULL
GROUP BY CUBE (job_location, job_work_from_home)
HAVING count(*) > 0
