SELECT *, false AS is_placeholder FROM company_dim
UNION ALL BY NAME
SELECT company_id, true AS is_placeholder
FROM (SELECT company_id FROM job_postings_fact UNION SELECT company_id FROM job_postings_feed)
ANTI JOIN company_dim USING (company_id)
WHERE company_id IS NOT NULL
