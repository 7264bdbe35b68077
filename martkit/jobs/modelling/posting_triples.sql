WITH texts AS (
    SELECT 'job:' || job_id AS subject, job_title_short,
           salary_year_avg::VARCHAR AS salary_year_avg,
           job_work_from_home::VARCHAR AS job_work_from_home,
           job_posted_date::VARCHAR AS job_posted_date, job_location,
           'company:' || company_id AS posted_by, 'skill:' || skill_id AS requires_skill
    FROM job_postings_fact LEFT JOIN skills_job_dim USING (job_id)
)
SELECT DISTINCT *
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (subject)) INTO NAME predicate VALUE object_value)
