WITH entries AS (
    SELECT job_id, changed_at, job_location, row_number() OVER job AS place,
           lag(job_location) OVER job AS earlier,
           place > 1 AND job_location IS DISTINCT FROM earlier AS moved
    FROM (SELECT DISTINCT * FROM job_change_log WHERE operation_type <> 'DELETE')
    WINDOW job AS (PARTITION BY job_id ORDER BY changed_at, change_id)
)
SELECT job_id, last(job_location ORDER BY place) AS current_location,
       last(earlier ORDER BY place) FILTER (moved) AS previous_location,
       max(changed_at) FILTER (moved) AS moved_at, count(*) FILTER (moved) AS move_count
FROM entries
GROUP BY job_id
