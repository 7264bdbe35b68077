SELECT feed_id, job_id, 'salary_year_avg' AS column_name, 'min_value' AS rule_type,
       'finance' AS team
FROM job_postings_feed WHERE salary_year_avg < 0
UNION ALL
SELECT feed_id, job_id, 'job_posted_date', 'recency_days', 'finance'
FROM job_postings_feed WHERE DATE '2024-03-31' - job_posted_date > 90
UNION ALL
SELECT feed_id, job_id, 'job_title_short', 'not_null', 'recruiting'
FROM job_postings_feed WHERE job_title_short IS NULL
UNION ALL
SELECT feed_id, job_id, 'job_location', 'not_null', 'recruiting'
FROM job_postings_feed WHERE job_location IS NULL
