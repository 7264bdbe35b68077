WITH features AS (
    SELECT DISTINCT job_location, (job_posted_date + 1)::TIMESTAMP AS feature_computed_at,
           avg(salary_year_avg) OVER (
               PARTITION BY job_location ORDER BY job_posted_date
               RANGE INTERVAL 29 DAYS PRECEDING) AS mean
    FROM job_postings_fact
    WHERE salary_year_avg IS NOT NULL AND job_posted_date IS NOT NULL
)
SELECT job_id, p.job_location, feature_computed_at,
       if(job_posted_date < feature_computed_at + INTERVAL 720 HOURS, mean, NULL) AS feature_value
FROM job_postings_fact p
LEFT JOIN features f ON p.job_location = f.job_location AND feature_computed_at <= job_posted_date
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY feature_computed_at DESC) = 1
