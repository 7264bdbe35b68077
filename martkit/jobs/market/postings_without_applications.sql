SELECT job_id, job_title_short, job_posted_date,
       count(DISTINCT event_id) FILTER (event_type = 'view') AS view_count,
       NOT EXISTS (FROM candidate_events WHERE event_type = 'apply' AND job_id IS NULL) AS certain
FROM job_postings_fact LEFT JOIN candidate_events USING (job_id)
GROUP BY job_id, job_title_short, job_posted_date
HAVING count(*) FILTER (event_type = 'apply') = 0
