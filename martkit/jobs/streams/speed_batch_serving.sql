SELECT event_time::DATE::TIMESTAMP AS period_start, 'batch' AS layer, count(*) AS job_count,
       avg(salary_year_avg) AS salary_avg, median(salary_year_avg) AS median_salary
FROM job_postings_feed
WHERE event_time < TIMESTAMP '2024-03-31'
GROUP BY 1
UNION ALL
SELECT time_bucket(INTERVAL 15 MINUTES, event_time), 'speed', count(*), avg(salary_year_avg), NULL
FROM job_postings_feed
WHERE event_time >= TIMESTAMP '2024-03-31' AND salary_year_avg IS NOT NULL
GROUP BY 1
