WITH flat AS (
    SELECT *, salary_year_avg IS NOT NULL AS has_salary,
           if(load_timestamp < TIMESTAMP '2024-01-01', 1, 2) AS load_no
    FROM job_postings_fact
), first_seen AS (
    SELECT *, min(load_no) OVER (PARTITION BY job_title_short) AS title_load,
           min(load_no) OVER (PARTITION BY job_location) AS location_load,
           min(load_no) OVER (PARTITION BY job_work_from_home, has_salary) AS arrangement_load
    FROM flat
)
SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date, job_location,
       has_salary,
       dense_rank() OVER (ORDER BY title_load, job_title_short NULLS FIRST) AS job_title_key,
       dense_rank() OVER (ORDER BY location_load, job_location NULLS FIRST) AS location_key,
       dense_rank() OVER (ORDER BY arrangement_load, job_work_from_home NULLS FIRST, has_salary)
           AS arrangement_key,
       city, country, year(job_posted_date)::INT AS posted_year,
       quarter(job_posted_date)::INT AS posted_quarter, month(job_posted_date)::INT AS posted_month
FROM first_seen LEFT JOIN location_geocoding ON job_location = location_raw
