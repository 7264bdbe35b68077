SELECT DISTINCT event_id, feed_id, job_id, candidate_id, job_title_short, salary_year_avg
FROM candidate_events JOIN job_postings_feed USING (job_id)
WHERE event_type = 'apply'
  AND received_at <= event_timestamp + INTERVAL 1 DAY
  AND load_timestamp <= event_time + INTERVAL 1 DAY
  AND event_timestamp BETWEEN event_time AND event_time + INTERVAL 7 DAYS
