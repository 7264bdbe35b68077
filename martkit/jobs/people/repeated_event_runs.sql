WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY event_timestamp, event_id)
               AS place,
           place - row_number() OVER (
               PARTITION BY candidate_id, event_type ORDER BY event_timestamp, event_id) AS stretch
    FROM (SELECT DISTINCT * FROM candidate_events)
    WHERE candidate_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT arg_min(event_id, place) AS first_event_id, candidate_id, event_type,
       min(event_timestamp) AS run_start, max(event_timestamp) AS run_end, count(*) AS run_length
FROM numbered
GROUP BY candidate_id, event_type, stretch
HAVING count(*) >= 3
