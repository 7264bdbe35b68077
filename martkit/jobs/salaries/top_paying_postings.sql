WITH paid AS (
    SELECT job_id, job_location, salary_year_avg FROM job_postings_fact
    WHERE salary_year_avg IS NOT NULL
), lists AS (
    SELECT 'location' AS list_name,
           row_number() OVER (PARTITION BY job_location ORDER BY salary_year_avg DESC, job_id)::INT
               AS place, *
    FROM paid QUALIFY place <= 2
    UNION ALL
    SELECT 'overall', row_number() OVER (ORDER BY salary_year_avg DESC, job_id)::INT AS place, *
    FROM paid WHERE salary_year_avg >= 130000 QUALIFY place <= 5
    UNION ALL
    SELECT 'second_highest', 2, NULL, NULL, max(salary_year_avg)
    FROM paid WHERE salary_year_avg < (SELECT max(salary_year_avg) FROM paid)
)
SELECT *, salary_year_avg - (SELECT avg(salary_year_avg) FROM paid) AS above_average FROM lists
