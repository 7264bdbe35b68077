WITH polls(poll) AS (
    VALUES (TIMESTAMP '2024-03-20'), (TIMESTAMP '2024-03-24'), (TIMESTAMP '2024-03-31')
), outbox AS (
    SELECT DISTINCT change_id AS outbox_id, job_id, 'JobPostingCreated' AS event_type,
           json_object('job_id', job_id, 'job_title_short', job_title_short,
                       'salary_year_avg', salary_year_avg,
                       'event_time', strftime(changed_at, '%Y-%m-%dT%H:%M:%S'))::VARCHAR AS payload,
           changed_at AS created_at,
           (SELECT min(poll) FROM polls WHERE changed_at + INTERVAL 5 SECONDS < poll)
               AS published_at
    FROM job_change_log
    WHERE operation_type = 'INSERT'
)
SELECT * FROM outbox WHERE published_at IS NULL OR published_at >= TIMESTAMP '2024-03-24'
