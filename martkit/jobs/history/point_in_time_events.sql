SELECT event_id, e.job_id, event_type, event_timestamp, changed_at AS valid_from, job_location,
       job_work_from_home
FROM (SELECT DISTINCT * FROM candidate_events) e
ASOF JOIN (
    SELECT * FROM job_change_log
    QUALIFY row_number() OVER (PARTITION BY job_id, changed_at ORDER BY change_id DESC) = 1
) c ON e.job_id = c.job_id AND event_timestamp >= changed_at
WHERE operation_type <> 'DELETE' AND event_timestamp IS NOT NULL
