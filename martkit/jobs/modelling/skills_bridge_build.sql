WITH lists AS (
    SELECT job_id, job_skills FROM job_postings_feed
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
), pieces AS (
    SELECT job_id, lower(trim(unnest(string_split(job_skills, ',')), ' ')) AS piece FROM lists
)
SELECT job_id, piece AS skill_name, min(skill_id) AS skill_id
FROM pieces LEFT JOIN skills_dim ON piece = lower(trim(skill_name, ' '))
WHERE piece <> ''
GROUP BY job_id, piece
