WITH lines AS (
    SELECT raw_id,
           CASE WHEN regexp_full_match(raw_payload || ',', '(("([^"]|"")*"|[^,"]*),){6}')
                THEN regexp_extract_all(raw_payload || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           END AS fields,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN fields] AS texts,
           [if(x IN ('', 'NULL', 'N/A'), NULL, x) FOR x IN texts] AS f
    FROM job_postings_raw
    WHERE payload_format = 'csv'
), judged AS (
    SELECT raw_id, f,
           CASE WHEN f[5] SIMILAR TO '\d{4}-\d\d-\d\d' AND f[5] NOT LIKE '0000%'
                THEN TRY_CAST(f[5] AS DATE) END AS posted,
           CASE WHEN f[1] IS NULL OR f[1] NOT SIMILAR TO '[0-9]{1,18}'
                     OR lower(f[4]) NOT IN ('true', 'false') THEN 'malformed line'
                WHEN f[3] NOT SIMILAR TO '[0-9]{1,18}' THEN 'salary not numeric'
                WHEN posted > DATE '2024-03-31' THEN 'posted_date is future'
                WHEN f[6] IS NULL THEN 'location is null'
                WHEN posted IS NULL THEN 'unknown'
           END AS error_reason,
           error_reason IS NULL AS valid
    FROM lines
)
SELECT raw_id, if(valid, 'fact', 'quarantine') AS destination, error_reason,
       if(valid, f[1], NULL)::BIGINT AS job_id, if(valid, f[3], NULL)::BIGINT AS salary_year_avg,
       if(valid, posted, NULL) AS job_posted_date
FROM judged
