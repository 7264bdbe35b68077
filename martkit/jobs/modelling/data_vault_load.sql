WITH counted AS (
    SELECT *, load_timestamp::DATE AS load_date,
           json_array(job_title_short, salary_year_avg, job_work_from_home)::VARCHAR AS details
    FROM job_postings_feed
    QUALIFY row_number() OVER (
        PARTITION BY job_id, load_date ORDER BY load_timestamp DESC, feed_id DESC) = 1
), compared AS (
    SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY job_id ORDER BY load_date)
           AS changed
    FROM counted
)
SELECT job_id, sha256('["' || job_id || '"]') AS job_key, min(load_date) AS hub_load_date,
       first(job_source ORDER BY load_date) AS record_source,
       count(DISTINCT job_location) AS location_links,
       count(*) FILTER (changed) AS satellite_versions,
       max(load_date) FILTER (changed) AS version_load_date,
       last(job_title_short ORDER BY load_date) AS job_title_short,
       last(salary_year_avg ORDER BY load_date) AS salary_year_avg,
       last(job_work_from_home ORDER BY load_date) AS job_work_from_home
FROM compared
GROUP BY job_id
