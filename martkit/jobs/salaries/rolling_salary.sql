SELECT job_id, job_title_short, job_posted_date, row_number() OVER title AS cumulative_postings,
       first_value(salary_year_avg) OVER title AS first_salary,
       avg(salary_year_avg) OVER (title ROWS 29 PRECEDING) AS avg_last_30_rows,
       avg(salary_year_avg) OVER (ORDER BY job_posted_date RANGE INTERVAL 7 DAYS PRECEDING)
           AS market_7day_avg
FROM job_postings_fact
WHERE job_posted_date IS NOT NULL
WINDOW title AS (PARTITION BY job_title_short ORDER BY job_posted_date, job_id)
