SELECT job_id, salary_year_avg, company_name, company_industry, company_size,
       count(skill_name)::INT AS skill_count,
       coalesce(string_agg(skill_name, ', ' ORDER BY skill_id), '') AS skill_list
FROM job_postings_fact
LEFT JOIN company_dim USING (company_id)
LEFT JOIN (SELECT DISTINCT * FROM skills_job_dim) USING (job_id)
LEFT JOIN skills_dim USING (skill_id)
WHERE job_title_short = 'Data Engineer' AND job_work_from_home AND salary_year_avg > 100000
GROUP BY ALL
