SELECT job_id, job_title_short, salary_year_avg, row_number() OVER listed AS row_no,
       lag(salary_year_avg) OVER listed AS prev_salary,
       lead(salary_year_avg) OVER listed AS next_salary,
       rank() OVER by_pay AS salary_rank, dense_rank() OVER by_pay AS dense_salary_rank,
       percent_rank() OVER by_pay AS relative_rank, cume_dist() OVER by_pay AS cumulative_share,
       CASE WHEN dense_salary_rank <= ceil(0.25 * count(*) OVER title) THEN 1
            WHEN dense_salary_rank <= ceil(0.5 * count(*) OVER title) THEN 2
            WHEN dense_salary_rank <= ceil(0.75 * count(*) OVER title) THEN 3
            ELSE 4
       END AS salary_tier,
       salary_year_avg > avg(salary_year_avg) OVER title AS above_title_avg
FROM job_postings_fact
WHERE salary_year_avg IS NOT NULL
WINDOW title AS (PARTITION BY job_title_short),
       by_pay AS (PARTITION BY job_title_short ORDER BY salary_year_avg DESC),
       listed AS (PARTITION BY job_title_short ORDER BY salary_year_avg DESC, job_id)
