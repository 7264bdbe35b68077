SELECT job_title_short, year(job_posted_date)::INT AS posted_year,
       count(*) FILTER (quarter(job_posted_date) = 1) AS q1,
       count(*) FILTER (quarter(job_posted_date) = 2) AS q2,
       count(*) FILTER (quarter(job_posted_date) = 3) AS q3,
       count(*) FILTER (quarter(job_posted_date) = 4) AS q4
FROM job_postings_fact
WHERE job_posted_date IS NOT NULL
GROUP BY ALL
