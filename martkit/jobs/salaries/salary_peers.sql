SELECT own.job_id, own.salary_year_avg, count(peer.job_id) AS peer_count,
       min(peer.salary_year_avg) - own.salary_year_avg AS min_diff,
       max(peer.salary_year_avg) - own.salary_year_avg AS max_diff,
       avg(peer.salary_year_avg) AS peer_avg_salary
FROM job_postings_fact own
LEFT JOIN job_postings_fact peer
    ON peer.job_title_short = own.job_title_short AND peer.job_id <> own.job_id
   AND peer.salary_year_avg >= 0.85 * own.salary_year_avg
   AND peer.salary_year_avg <= 1.15 * own.salary_year_avg
WHERE own.salary_year_avg IS NOT NULL
GROUP BY own.job_id, own.salary_year_avg
