WITH chosen AS (
    SELECT * FROM job_postings_feed
    QUALIFY row_number() OVER (
        PARTITION BY job_id
        ORDER BY job_posted_date DESC NULLS LAST, salary_year_avg DESC NULLS LAST, feed_id DESC) = 1
)
SELECT job_id, if(feed_id IS NULL, f.job_title_short, c.job_title_short) AS job_title_short,
       coalesce(c.salary_year_avg, f.salary_year_avg) AS salary_year_avg,
       if(feed_id IS NULL, f.job_location, c.job_location) AS job_location,
       CASE WHEN feed_id IS NULL THEN 'kept' WHEN f.job_id IS NULL THEN 'inserted' ELSE 'updated'
       END AS merge_action
FROM job_postings_fact f FULL JOIN chosen c USING (job_id)
