SELECT principal, if(principal = 'analytics_reader', NULL, job_id) AS job_id, job_title_short,
       salary_year_avg,
       if(principal = 'analytics_reader', NULL, job_posted_date) AS job_posted_date, job_location
FROM job_postings_fact
LEFT JOIN location_geocoding ON job_location = location_raw
JOIN (VALUES ('mgr_001', 'us_east'), ('mgr_002', 'us_south'), ('mgr_002', 'eu_west'),
             ('recruiter_all', NULL), ('analytics_reader', NULL)) grants(principal, granted)
    ON granted IS NULL OR granted = region_name
