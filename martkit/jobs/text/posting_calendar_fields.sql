SELECT job_id, (DATE '2024-03-31' - job_posted_date)::INT AS days_open,
       job_posted_date::TIMESTAMP AT TIME ZONE 'America/New_York' AT TIME ZONE 'UTC'
           AS posted_date_utc,
       (epoch_us(load_timestamp) - epoch_us(posted_date_utc)) // 1000000 AS load_delay_seconds,
       date_trunc('quarter', job_posted_date)::DATE AS quarter_start,
       dayofyear(job_posted_date)::INT AS day_of_year
FROM job_postings_fact
WHERE job_posted_date >= DATE '2024-03-01'
