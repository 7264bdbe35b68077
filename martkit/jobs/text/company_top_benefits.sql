WITH offers AS (
    SELECT job_id, details ->> 'company_name' AS company_name,
           unnest(json_extract(details, '$.benefits[*]')) AS element
    FROM (SELECT job_id, TRY_CAST(job_details AS JSON) AS details FROM job_postings_fact)
    WHERE json_type(details, 'company_name') = 'VARCHAR'
), counts AS (
    SELECT company_name, element ->> '$' AS benefit, count(*) AS mentions,
           count(DISTINCT job_id) AS postings
    FROM offers
    WHERE json_type(element) = 'VARCHAR'
    GROUP BY ALL
)
SELECT company_name,
       row_number() OVER (PARTITION BY company_name ORDER BY mentions DESC, benefit)::INT AS place,
       benefit, mentions,
       max(if(benefit = 'remote', postings, 0)) OVER (PARTITION BY company_name)
           AS postings_with_remote
FROM counts
QUALIFY place <= 2
