WITH pages AS (
    SELECT *, json_extract(TRY_CAST(raw_payload AS JSON), '$.data[*]') AS items
    FROM job_postings_raw
    WHERE payload_format = 'page'
), records AS (
    SELECT extracted_at, raw_id, unnest(items) AS r, generate_subscripts(items, 1) AS place
    FROM pages
), typed AS (
    SELECT if(json_type(r, 'id') LIKE '%BIGINT', TRY_CAST(r ->> 'id' AS BIGINT), NULL) AS job_id,
           if(json_type(r, 'title') = 'VARCHAR', r ->> 'title', NULL) AS job_title_short,
           if(json_type(r, 'salary') LIKE '%BIGINT', TRY_CAST(r ->> 'salary' AS BIGINT), NULL)
               AS salary_year_avg,
           coalesce((r -> 'remote')::VARCHAR = 'true', false) AS job_work_from_home,
           TRY_CAST(regexp_extract(r ->> 'posted_at', '^\d{4}-\d\d-\d\d') AS DATE)
               AS job_posted_date,
           if(json_type(r, 'location') = 'VARCHAR', r ->> 'location', '') AS job_location
    FROM records
    WHERE job_id IS NOT NULL AND job_title_short IS NOT NULL AND job_posted_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extracted_at, raw_id, place) = 1
)
SELECT * FROM typed ANTI JOIN job_postings_fact USING (job_id)
