WITH gate AS (
    SELECT CASE
        WHEN NOT EXISTS (FROM location_geocoding WHERE loaded_at >= TIMESTAMP '2024-03-30 23:00')
            THEN 'stale_location_geocoding'
        WHEN NOT EXISTS (
            FROM job_postings_feed WHERE load_timestamp >= TIMESTAMP '2024-03-30 18:00')
            THEN 'stale_job_feeds'
        WHEN NOT EXISTS (FROM currency_rates WHERE loaded_at >= TIMESTAMP '2024-03-24')
            THEN 'stale_salary_lookup'
        ELSE 'ready'
    END AS dependency_status
), batch AS (
    SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
           coalesce(location_standardized, job_location) AS job_location
    FROM job_postings_feed LEFT JOIN location_geocoding ON job_location = location_raw
    WHERE load_timestamp::DATE = (SELECT max(load_timestamp)::DATE FROM job_postings_feed)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
)
SELECT batch.*, dependency_status FROM gate LEFT JOIN batch ON dependency_status = 'ready'
