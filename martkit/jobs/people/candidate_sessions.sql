WITH views AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER candidate + INTERVAL 168 HOURS AS starts
    FROM (SELECT DISTINCT * FROM candidate_events)
    WHERE event_type = 'view' AND candidate_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW candidate AS (PARTITION BY candidate_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (starts) OVER candidate::INT AS session_no
    FROM views
    WINDOW candidate AS (PARTITION BY candidate_id ORDER BY event_timestamp)
)
SELECT candidate_id, session_no, min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end,
       (session_end::DATE - session_start::DATE)::INT AS span_days, count(*) AS view_count,
       count(DISTINCT job_title_short) AS distinct_titles
FROM numbered LEFT JOIN job_postings_fact USING (job_id)
GROUP BY candidate_id, session_no
