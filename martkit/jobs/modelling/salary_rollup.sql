SELECT job_title_short, job_location, grouping(job_title_short)::INT AS job_title_short_totalled,
       grouping(job_location)::INT AS job_location_totalled, count(*) AS posting_count,
       round(100 * sum(salary_year_avg) FILTER (salary_year_avg > 0)
             / count(*) FILTER (salary_year_avg > 0)) / 100 AS avg_salary,
       median(salary_year_avg) AS median_salary, max(job_posted_date) AS latest_posting_date,
       min(salary_year_avg) AS min_salary, max(salary_year_avg) AS max_salary
FROM job_postings_fact
WHERE salary_year_avg IS NOT NULL
GROUP BY ROLLUP (job_title_short, job_location)
HAVING count(*) > 0
