WITH texts AS (
    SELECT job_id,
           regexp_extract_all(concat(job_title, ' ', job_description), '[\pL\p{Nd}]+') AS words
    FROM job_postings_fact
), terms AS (
    SELECT lower(unnest(words)) AS term, job_id, generate_subscripts(words, 1)::INT AS place
    FROM texts
)
SELECT term, job_id, count(*)::INT AS term_count, list(place ORDER BY place) AS positions,
       count(*) OVER (PARTITION BY term) AS document_count
FROM terms
GROUP BY term, job_id
