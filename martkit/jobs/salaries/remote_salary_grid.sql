WITH remote AS (
    FROM job_postings_fact WHERE job_work_from_home AND job_posted_date >= DATE '2024-01-01'
), grid AS (
    SELECT DISTINCT make_date(2024, unnest(range(1, 13)), 1) AS month_start, job_location
    FROM remote
)
SELECT month_start, g.job_location, count(salary_year_avg) AS job_count,
       coalesce(avg(salary_year_avg), 0) AS avg_salary
FROM grid g
LEFT JOIN remote r
    ON r.job_location IS NOT DISTINCT FROM g.job_location
   AND date_trunc('month', job_posted_date) = month_start
GROUP BY ALL
