WITH payloads AS (
    SELECT *, TRY_CAST(raw_payload AS JSON) AS p FROM job_postings_raw WHERE payload_format = 'json'
)
SELECT TRY_CAST(regexp_extract(p ->> 'id', '^[0-9]{1,18}$') AS BIGINT) AS job_id,
       if(json_type(p, 'title') = 'VARCHAR', p ->> 'title', NULL) AS job_title_short,
       TRY_CAST(regexp_extract(p ->> 'salary', '^-?[0-9]{1,18}$') AS BIGINT) AS salary_year_avg,
       CASE lower(p ->> 'remote') WHEN 'true' THEN true WHEN 'false' THEN false
       END AS job_work_from_home,
       TRY_CAST(regexp_extract(p ->> 'posted_date', '^\d{4}-\d\d-\d\d$') AS DATE)
           AS job_posted_date,
       if(json_type(p, 'location') = 'VARCHAR', p ->> 'location', NULL) AS job_location,
       source_name, load_id
FROM payloads
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extracted_at DESC, raw_id DESC) = 1
