SELECT job_title_short, count(*) AS posting_count,
       count(*) - count(salary_year_avg) AS missing_salary, avg(salary_year_avg) AS avg_salary,
       quantile_cont(salary_year_avg, 0.25) AS p25_salary, median(salary_year_avg) AS median_salary,
       quantile_cont(salary_year_avg, 0.75) AS p75_salary,
       quantile_disc(salary_year_avg, 0.75) AS p75_discrete
FROM job_postings_fact
GROUP BY job_title_short
HAVING median_salary > 90000
