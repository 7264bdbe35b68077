SELECT a.event_id, a.candidate_id, a.job_id, a.event_timestamp AS applied_at,
       t.event_id AS touch_event_id, t.event_type AS touch_type, t.event_timestamp AS touched_at
FROM candidate_events AS a
LEFT JOIN candidate_events AS t
    ON t.candidate_id = a.candidate_id AND t.job_id = a.job_id AND t.event_type IN ('view', 'save')
    AND t.event_timestamp BETWEEN a.event_timestamp - INTERVAL 7 DAYS AND a.event_timestamp
WHERE a.event_type = 'apply'
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY touched_at DESC, t.event_id DESC) = 1
