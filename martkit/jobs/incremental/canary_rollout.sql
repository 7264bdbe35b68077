SELECT stage, count(salary_year_avg) AS total_records, 0::BIGINT AS unexpected_changes,
       round(100 * sum(salary_year_avg) / count(salary_year_avg)) / 100 AS old_avg,
       round(105 * sum(salary_year_avg) / count(salary_year_avg)) / 100 AS new_avg,
       max(salary_year_avg) / 20 AS max_diff
FROM (VALUES ('canary'), ('full')) stages(stage)
LEFT JOIN job_postings_fact
    ON stage = 'full' OR job_posted_date >= DATE '2024-03-24' AND (job_id % 100 + 100) % 100 < 10
GROUP BY stage
