WITH punctual AS (
    SELECT DISTINCT event_id, candidate_id, job_id, event_type, event_timestamp
    FROM candidate_events
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL
      AND received_at <= event_timestamp + INTERVAL 1 DAY
)
SELECT a.event_id, a.candidate_id, a.job_id, a.event_timestamp AS applied_at,
       a.event_timestamp + INTERVAL 7 DAYS AS deadline
FROM punctual AS a
ANTI JOIN punctual AS i
    ON i.event_type = 'interview' AND i.candidate_id = a.candidate_id AND i.job_id = a.job_id
   AND i.event_timestamp > a.event_timestamp
   AND i.event_timestamp <= a.event_timestamp + INTERVAL 7 DAYS
WHERE a.event_type = 'apply'
  AND a.event_timestamp + INTERVAL 8 DAYS >= (SELECT max(received_at) FROM candidate_events)
