SELECT load_timestamp::DATE AS check_date, count(*) AS total_records,
       round(10000 * count(salary_year_avg) / count(*)) / 100 AS completeness_pct,
       round(10000 * count(*) FILTER (salary_year_avg BETWEEN 20000 AND 500000)
             / nullif(count(salary_year_avg), 0)) / 100 AS validity_pct,
       round(10000 * count(*) FILTER (job_location SIMILAR TO '[A-Z][A-Z]') / count(*)) / 100
           AS consistency_pct,
       round(10000 * count(*) FILTER (job_posted_date >= load_timestamp::DATE - 2) / count(*)) / 100
           AS timeliness_pct,
       count(*) - count(DISTINCT job_id) AS duplicate_job_ids,
       (completeness_pct < 95 OR validity_pct < 98 OR consistency_pct < 90 OR timeliness_pct < 85
        OR duplicate_job_ids > 0) IS TRUE AS breached
FROM job_postings_feed
GROUP BY check_date
