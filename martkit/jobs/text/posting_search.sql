WITH texts AS (
    SELECT job_id,
           regexp_extract_all(concat(job_title, ' ', job_description), '[\pL\p{Nd}]+') AS words
    FROM job_postings_fact
), terms AS (
    SELECT job_id, lower(unnest(words)) AS term, lower(unnest(words[2:])) AS next_term FROM texts
), counts AS (
    SELECT job_id, count(*) FILTER (term = 'engineer')::INT AS engineer,
           count(*) FILTER (term = 'data')::INT AS data,
           count(*) FILTER (term IN ('analyst', 'scientist'))::INT AS either,
           count(*) FILTER (term = 'machine' AND next_term = 'learning')::INT AS phrase,
           count(*) FILTER (term = 'junior') AS junior
    FROM terms
    GROUP BY job_id
)
SELECT 'term' AS search_name, job_id, engineer AS score FROM counts WHERE engineer > 0
UNION ALL
SELECT 'all_of', job_id, data + engineer FROM counts WHERE data > 0 AND engineer > 0
UNION ALL
SELECT 'any_of', job_id, either FROM counts WHERE either > 0
UNION ALL
SELECT 'phrase', job_id, phrase FROM counts WHERE phrase > 0 AND junior = 0
UNION ALL
(SELECT 'top_data', job_id, data FROM counts WHERE data > 0 ORDER BY data DESC, job_id LIMIT 10)
