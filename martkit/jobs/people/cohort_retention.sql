WITH activity AS (
    SELECT candidate_id, event_timestamp::DATE AS day,
           min(day) OVER (PARTITION BY candidate_id) AS first_day,
           date_trunc('month', first_day)::DATE AS cohort_month
    FROM candidate_events
    WHERE candidate_id IS NOT NULL AND event_timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT candidate_id) AS cohort_size,
           count(DISTINCT candidate_id) FILTER (day = first_day + 1) AS returned
    FROM activity
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since_cohort, cohort_size,
       count(DISTINCT candidate_id) AS active_candidates,
       (round(10000 * active_candidates / cohort_size) / 100)::DECIMAL(5, 2) AS retention_rate_pct,
       (round(10000 * returned / cohort_size) / 100)::DECIMAL(5, 2) AS next_day_pct
FROM activity JOIN cohorts USING (cohort_month)
WHERE months_since_cohort <= 6
GROUP BY cohort_month, months_since_cohort, cohort_size, returned
