WITH versions AS (
    SELECT e.*, job_title_short, salary_year_avg, job_work_from_home,
           (operation_type <> 'DELETE'
            AND event_timestamp BETWEEN job_posted_date AND job_posted_date + INTERVAL 7 DAYS)
               IS TRUE AS matched
    FROM candidate_events e
    LEFT JOIN job_change_log c ON e.job_id = c.job_id AND changed_at <= event_timestamp
    WHERE event_type = 'apply'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT event_id, job_id, candidate_id, matched,
       if(matched, job_title_short, NULL) AS job_title_short,
       if(matched, salary_year_avg, NULL) AS salary_year_avg,
       if(matched, job_work_from_home, NULL) AS job_work_from_home
FROM versions
