WITH well_paid AS (
    SELECT job_title_short, job_location FROM job_postings_fact WHERE salary_year_avg > 120000
), remote AS (
    SELECT job_title_short, job_location FROM job_postings_fact WHERE job_work_from_home
), results AS (
    SELECT 'union' AS operation, * FROM (FROM well_paid UNION FROM remote)
    UNION ALL
    SELECT 'intersect', * FROM (FROM well_paid INTERSECT FROM remote)
    UNION ALL
    SELECT 'except', * FROM (FROM well_paid EXCEPT FROM remote)
)
SELECT r.*, count(*) AS occurrences
FROM results r
JOIN (FROM well_paid UNION ALL FROM remote) p
    ON p.job_title_short = r.job_title_short AND p.job_location IS NOT DISTINCT FROM r.job_location
GROUP BY ALL
