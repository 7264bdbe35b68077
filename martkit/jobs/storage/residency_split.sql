SELECT if(region_residency IN ('EU', 'US'), region_residency, 'OTHER') AS store,
       if(job_work_from_home, 'remote', 'onsite') AS work_type, job_title_short,
       count(*) AS posting_count, avg(salary_year_avg) AS avg_salary
FROM job_postings_fact LEFT JOIN location_geocoding ON job_location = location_raw
GROUP BY ALL
