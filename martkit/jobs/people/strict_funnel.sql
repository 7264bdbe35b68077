WITH timed AS (
    SELECT DISTINCT candidate_id, job_id, event_type, event_timestamp FROM candidate_events
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL AND event_timestamp IS NOT NULL
), viewed AS (
    FROM timed WHERE event_type = 'view'
), applied AS (
    FROM timed e
    SEMI JOIN viewed p ON e.candidate_id = p.candidate_id AND e.job_id = p.job_id
                      AND e.event_timestamp > p.event_timestamp
    WHERE event_type = 'apply'
), interviewed AS (
    FROM timed e
    SEMI JOIN applied p ON e.candidate_id = p.candidate_id AND e.job_id = p.job_id
                       AND e.event_timestamp > p.event_timestamp
    WHERE event_type = 'interview'
), reached AS (
    SELECT DISTINCT event_type, candidate_id, job_id
    FROM (FROM viewed UNION ALL FROM applied UNION ALL FROM interviewed)
)
SELECT step_no, step_name, count(job_id) AS pair_count,
       count(DISTINCT candidate_id) AS candidate_count
FROM (VALUES (1, 'view'), (2, 'apply'), (3, 'interview')) steps(step_no, step_name)
LEFT JOIN reached ON event_type = step_name
GROUP BY ALL
