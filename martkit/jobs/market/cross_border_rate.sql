SELECT job_posted_date, count(*) AS posting_count,
       count(*) FILTER (place.country <> home.country) AS abroad_count,
       (round(100 * abroad_count / posting_count) / 100)::DECIMAL(3, 2) AS abroad_rate
FROM job_postings_fact
JOIN company_dim USING (company_id)
JOIN location_geocoding place ON place.location_raw = job_location
JOIN location_geocoding home ON home.location_raw = company_hq_location
WHERE job_posted_date IS NOT NULL AND place.country IS NOT NULL AND home.country IS NOT NULL
GROUP BY job_posted_date
