SELECT job_id, job_title_short, salary_year_avg, job_work_from_home, job_posted_date,
       job_location, region_name
FROM job_postings_feed JOIN location_geocoding ON job_location = location_raw
WHERE region_name IS NOT NULL AND salary_year_avg > 0 AND job_posted_date >= DATE '2024-01-01'
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY job_posted_date DESC, load_timestamp DESC, feed_id DESC) = 1
