WITH texts AS (
    SELECT raw_id,
           json_extract_string(TRY_CAST(raw_payload AS JSON),
                               ['id', 'title', 'salary', 'remote', 'posted_date', 'location'])
               AS raw,
           [if(trim(x, ' ') IN ('', 'NULL', 'N/A'), NULL, trim(x, ' ')) FOR x IN raw] AS f,
           TRY_CAST(regexp_extract(replace(f[3], ',', ''), '^(-?[0-9]{1,18})(\.[0-9]+)?$', 1)
                    AS BIGINT) AS amount
    FROM job_postings_raw
    WHERE payload_format = 'json'
)
SELECT raw_id, TRY_CAST(regexp_extract(f[1], '^[0-9]{1,18}$') AS BIGINT) AS job_id,
       f[2] AS job_title_short, if(amount BETWEEN 0 AND 500000, amount, NULL) AS salary_year_avg,
       CASE lower(coalesce(f[4], 'false')) WHEN 'true' THEN true WHEN 'false' THEN false
       END AS job_work_from_home,
       CASE WHEN f[5] SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'
            THEN try_strptime(f[5], ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS job_posted_date,
       coalesce(f[6], 'Unknown') AS job_location,
       concat_ws('; ',
           if(job_id IS NULL, 'job_id is ' || if(f[1] IS NULL, 'missing', 'invalid'), NULL),
           if(f[2] IS NULL, 'job_title_short is missing', NULL),
           if(f[3] IS NOT NULL AND salary_year_avg IS NULL, 'salary_year_avg is invalid', NULL),
           if(job_work_from_home IS NULL, 'job_work_from_home is invalid', NULL),
           if(job_posted_date IS NULL,
              'job_posted_date is ' || if(f[5] IS NULL, 'missing', 'invalid'), NULL)) AS errors
FROM texts
