SELECT f.feed_id, f.job_id, f.salary_year_avg,
       count(p.job_id) OVER (PARTITION BY f.feed_id) AS peer_count,
       p.job_id AS nearest_job_id, p.salary_year_avg - f.salary_year_avg AS salary_diff
FROM job_postings_feed AS f
LEFT JOIN job_postings_fact AS p
    ON p.job_title_short = f.job_title_short AND p.job_id != f.job_id
    AND 100 * p.salary_year_avg::HUGEINT
        BETWEEN 85 * f.salary_year_avg::HUGEINT AND 115 * f.salary_year_avg::HUGEINT
QUALIFY row_number() OVER (PARTITION BY f.feed_id ORDER BY abs(salary_diff), p.job_id) = 1
