WITH snapshot AS (
    SELECT job_id, job_posted_date, job_title_short, job_location,
           min(event_timestamp) FILTER (event_type = 'apply')::DATE AS first_application_date,
           min(event_timestamp) FILTER (event_type = 'close')::DATE AS job_closed_date,
           min(event_timestamp) FILTER (event_type = 'hire')::DATE AS job_filled_date,
           count(DISTINCT event_id) FILTER (event_type = 'apply') AS application_count,
           (job_filled_date - job_posted_date)::INT AS days_to_hire
    FROM job_postings_fact LEFT JOIN candidate_events USING (job_id)
    WHERE job_posted_date IS NOT NULL
    GROUP BY job_id, job_posted_date, job_title_short, job_location
)
SELECT * EXCLUDE (job_title_short, job_location),
       median(days_to_hire) OVER (
           PARTITION BY year(job_posted_date), quarter(job_posted_date), job_title_short,
                        job_location) AS median_days_to_hire
FROM snapshot
