WITH paid AS (
    SELECT *, json_extract(TRY_CAST(job_details AS JSON), '$.skills[*]') AS listed
    FROM job_postings_fact
    WHERE salary_year_avg IS NOT NULL
), skills AS (
    SELECT 'required_skills' AS origin, unnest(required_skills).skill_name AS skill_name, job_id,
           salary_year_avg
    FROM paid
    UNION
    SELECT 'job_details', unnest([s ->> '$' FOR s IN listed IF json_type(s) = 'VARCHAR']), job_id,
           salary_year_avg
    FROM paid
)
SELECT origin, skill_name, count(*) AS job_count,
       round(100 * sum(salary_year_avg) / count(*)) / 100 AS avg_salary
FROM skills
WHERE skill_name IS NOT NULL
GROUP BY ALL
