-- The job also returns the feed_id of any one of a message's copies.
SELECT DISTINCT job_id, company_id, job_title_short, salary_year_avg, job_work_from_home,
       job_posted_date, job_location, job_source, job_skills, event_time
FROM job_postings_feed
