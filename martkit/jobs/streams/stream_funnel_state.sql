WITH marked AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER pair + INTERVAL 7 DAYS AS starts
    FROM (SELECT DISTINCT * FROM candidate_events)
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL
      AND received_at <= event_timestamp + INTERVAL 3 HOURS
    WINDOW pair AS (PARTITION BY candidate_id, job_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER pair AS episode
    FROM marked
    WINDOW pair AS (PARTITION BY candidate_id, job_id ORDER BY event_timestamp)
), episodes AS (
    SELECT candidate_id, job_id, min(event_timestamp) AS episode_start,
           max(event_timestamp) AS episode_end, count(*) AS event_count,
           min(event_timestamp) FILTER (event_type = 'view') AS viewed,
           list(event_timestamp) FILTER (event_type = 'apply') AS applied,
           max(event_timestamp) FILTER (event_type = 'interview') AS interviewed
    FROM numbered
    GROUP BY candidate_id, job_id, episode
)
SELECT candidate_id, job_id, episode_start, episode_end, event_count,
       CASE WHEN len([t FOR t IN applied IF viewed < t AND t < interviewed]) > 0 THEN 3
            WHEN len([t FOR t IN applied IF viewed < t]) > 0 THEN 2
            WHEN viewed IS NOT NULL THEN 1
            ELSE 0
       END AS stage
FROM episodes
