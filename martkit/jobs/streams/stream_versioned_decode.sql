WITH messages AS (
    SELECT raw_id, TRY_CAST(raw_payload AS JSON) AS p,
           CASE WHEN ((p ->> 'id') SIMILAR TO '[0-9]{1,18}') IS NOT TRUE THEN 'malformed'
                WHEN ((p -> 'schema_version')::VARCHAR IN ('1', '2')) IS NOT TRUE
                    THEN 'unknown_version'
                WHEN (p ->> 'salary') NOT SIMILAR TO '-?[0-9]{1,18}' THEN 'bad_salary'
                ELSE 'ok'
           END AS status,
           if(status = 'ok', p, NULL) AS body
    FROM job_postings_raw
    WHERE payload_format = 'json'
)
SELECT raw_id, status, (body ->> 'schema_version')::INT AS schema_version,
       (body ->> 'id')::BIGINT AS job_id,
       if(json_type(body, 'title') = 'VARCHAR', body ->> 'title', NULL) AS job_title_short,
       (body ->> 'salary')::BIGINT AS salary_year_avg
FROM messages
