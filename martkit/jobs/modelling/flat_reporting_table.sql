SELECT DISTINCT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, company_name, company_name || ' — ' || job_title_short AS job_label,
       skill_id, skill_name, skill_type
FROM job_postings_fact
LEFT JOIN company_dim USING (company_id)
LEFT JOIN skills_job_dim USING (job_id)
LEFT JOIN skills_dim USING (skill_id)
