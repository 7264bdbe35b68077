SELECT DISTINCT candidate_id, event_timestamp::DATE AS event_date,
       count(*) OVER (PARTITION BY candidate_id, event_date) AS events,
       count(*) OVER (PARTITION BY candidate_id ORDER BY event_date) AS events_so_far,
       min(event_date) OVER (PARTITION BY candidate_id) AS first_date,
       first_value(job_id) OVER (PARTITION BY candidate_id ORDER BY event_timestamp, event_id)
           AS first_job_id
FROM (SELECT DISTINCT * FROM candidate_events)
WHERE candidate_id IS NOT NULL AND event_timestamp IS NOT NULL
