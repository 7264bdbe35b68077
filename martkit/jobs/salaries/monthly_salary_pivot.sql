SELECT job_title_short,
       round(avg(salary_year_avg) FILTER (month(job_posted_date) = 1))::BIGINT AS jan,
       round(avg(salary_year_avg) FILTER (month(job_posted_date) = 2))::BIGINT AS feb,
       round(avg(salary_year_avg) FILTER (month(job_posted_date) = 3))::BIGINT AS mar,
       round(avg(salary_year_avg) FILTER (month(job_posted_date) = 4))::BIGINT AS apr,
       round(avg(salary_year_avg) FILTER (month(job_posted_date) = 5))::BIGINT AS may,
       round(avg(salary_year_avg) FILTER (month(job_posted_date) = 6))::BIGINT AS jun,
       count(*) FILTER (job_work_from_home) AS remote_count,
       count(*) FILTER (NOT job_work_from_home) AS onsite_count,
       sum(salary_year_avg) FILTER (job_work_from_home)::BIGINT AS remote_salary_total,
       sum(salary_year_avg) FILTER (NOT job_work_from_home)::BIGINT AS onsite_salary_total
FROM job_postings_fact
WHERE salary_year_avg IS NOT NULL AND year(job_posted_date) = 2023
GROUP BY job_title_short
