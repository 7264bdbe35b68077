SELECT job_id, job_posted_date,
       CASE WHEN job_posted_date < DATE '2017-03-31' THEN 'expired'
            WHEN job_posted_date < DATE '2022-03-31' THEN 'archive'
            WHEN job_posted_date < DATE '2024-01-01' THEN 'cool'
            ELSE 'hot'
       END AS tier
FROM job_postings_fact
