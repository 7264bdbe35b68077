WITH lines AS (
    SELECT regexp_extract_all(raw_payload || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM job_postings_raw
    WHERE payload_format = 'csv'
      AND regexp_full_match(raw_payload || ',', '(("([^"]|"")*"|[^,"]*),){6}')
), cleaned AS (
    SELECT [trim(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ' ') FOR x IN fields] AS texts,
           [if(x IN ('', 'NULL', 'N/A'), NULL, x) FOR x IN texts] AS f
    FROM lines
), typed AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^[0-9]{1,18}$') AS BIGINT) AS job_id,
           f[2] AS job_title_short,
           TRY_CAST(regexp_extract(replace(coalesce(f[3], '0'), ',', ''),
                                   '^(-?[0-9]{1,18})(\.[0-9]+)?$', 1) AS BIGINT) AS salary,
           CASE lower(f[4]) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
           CASE WHEN f[5] SIMILAR TO '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}'
                THEN try_strptime(f[5], ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS posted,
           f[6] AS job_location
    FROM cleaned
)
SELECT job_id, job_title_short, greatest(salary, 0) AS salary_year_avg,
       flag AS job_work_from_home, posted AS job_posted_date, job_location
FROM typed
WHERE COLUMNS(* EXCLUDE (job_location)) IS NOT NULL AND year(posted) > 0
