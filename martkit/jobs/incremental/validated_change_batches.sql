-- Only the first two batches can add zero salaries, so the last two are always kept.
WITH new_jobs AS (
    SELECT job_id, job_title_short, salary_year_avg
    FROM job_postings_feed ANTI JOIN job_postings_fact USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY feed_id) = 1
), inserted AS (
    FROM job_postings_fact
    UNION ALL BY NAME
    FROM new_jobs
    WHERE 50 * (SELECT count(*) FROM new_jobs WHERE salary_year_avg = 0)
        <= (SELECT count(*) FROM job_postings_fact)
), updated AS (
    SELECT *, job_title_short = 'Data Engineer' AS engineer,
           50 * count(*) FILTER (engineer AND salary_year_avg IS DISTINCT FROM 0) OVER ()
               <= count(*) OVER () AS kept,
           if(kept AND engineer, 0, salary_year_avg) AS salary
    FROM inserted
)
SELECT job_id, job_title_short, if(salary >= 0, salary, NULL) AS salary_year_avg,
       job_work_from_home, job_posted_date, job_location
FROM updated
WHERE job_posted_date IS NULL OR job_posted_date >= DATE '2024-01-01'
