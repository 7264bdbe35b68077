WITH counted AS (
    SELECT DISTINCT * FROM candidate_events
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL
      AND received_at <= event_timestamp + INTERVAL 1 DAY
), applications AS (
    SELECT event_id, candidate_id, job_id, event_timestamp AS applied_at,
           event_timestamp + INTERVAL 7 DAYS AS deadline
    FROM counted WHERE event_type = 'apply'
)
SELECT * FROM applications AS a
WHERE deadline + INTERVAL 1 DAY < (SELECT max(received_at) FROM candidate_events)
  AND NOT EXISTS (
      SELECT 1 FROM counted AS i
      WHERE i.event_type = 'interview' AND i.candidate_id = a.candidate_id AND i.job_id = a.job_id
        AND i.event_timestamp > a.applied_at AND i.event_timestamp <= a.deadline
  )
