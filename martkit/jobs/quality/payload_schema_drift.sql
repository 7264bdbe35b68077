WITH objects AS (
    SELECT raw_id, source_name, extracted_at::DATE AS extract_date, raw_payload
    FROM job_postings_raw
    WHERE payload_format = 'json'
      AND CASE WHEN json_valid(raw_payload) THEN json_type(raw_payload) = 'OBJECT' END
), members AS (
    SELECT raw_id, source_name, extract_date, member.key AS field_name,
           arg_max(member.type, member.id) AS kind
    FROM objects, json_each(raw_payload) AS member
    GROUP BY ALL
), fields AS (
    SELECT source_name, extract_date, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
                ELSE 'number'
           END AS json_type,
           count(*) AS holders
    FROM members WHERE kind != 'NULL' GROUP BY ALL
), days AS (
    SELECT source_name, extract_date, count(*) AS object_count,
           lag(extract_date) OVER (PARTITION BY source_name ORDER BY extract_date) AS earlier
    FROM objects GROUP BY source_name, extract_date
)
SELECT days.source_name, days.extract_date, field_name, json_type, object_count,
       max(if(fields.extract_date = days.extract_date, holders, 0)) AS field_count,
       CASE WHEN earlier IS NULL THEN 'baseline'
            WHEN count(*) = 2 THEN 'unchanged'
            WHEN max(fields.extract_date) = earlier THEN 'dropped'
            ELSE 'added'
       END AS drift
FROM days JOIN fields
  ON fields.source_name = days.source_name AND fields.extract_date IN (days.extract_date, earlier)
GROUP BY days.source_name, days.extract_date, earlier, field_name, json_type, object_count
