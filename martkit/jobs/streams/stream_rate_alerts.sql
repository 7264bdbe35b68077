WITH punctual AS (
    SELECT DISTINCT event_id, candidate_id, event_timestamp
    FROM candidate_events
    WHERE candidate_id IS NOT NULL AND received_at <= event_timestamp + INTERVAL 1 DAY
), over_limit AS (
    SELECT e.candidate_id, e.event_timestamp::DATE::TIMESTAMP AS period_start,
           e.event_id, e.event_timestamp
    FROM punctual AS e
    JOIN punctual AS recent
        ON recent.candidate_id = e.candidate_id
       AND recent.event_timestamp > e.event_timestamp - INTERVAL 24 HOURS
       AND (recent.event_timestamp, recent.event_id) <= (e.event_timestamp, e.event_id)
    GROUP BY ALL HAVING count(*) > 10
)
SELECT * FROM over_limit
QUALIFY row_number() OVER (
    PARTITION BY candidate_id, period_start ORDER BY event_timestamp, event_id) = 1
