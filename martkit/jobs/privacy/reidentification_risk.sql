WITH subsets AS (
    SELECT mask, concat_ws(',', if(mask & 1 > 0, 'job_title_short', NULL),
                                if(mask & 2 > 0, 'salary_year_avg', NULL),
                                if(mask & 4 > 0, 'job_location', NULL),
                                if(mask & 8 > 0, 'job_posted_date', NULL)) AS column_set
    FROM range(1, 16) AS masks(mask)
), sizes AS (
    SELECT mask, count(*) AS size
    FROM subsets, job_postings_fact
    GROUP BY mask, if(mask & 1 > 0, job_title_short, NULL), if(mask & 2 > 0, salary_year_avg, NULL),
             if(mask & 4 > 0, job_location, NULL), if(mask & 8 > 0, job_posted_date, NULL)
)
SELECT column_set, count(size) AS group_count, min(size) AS smallest_group,
       count(*) FILTER (size = 1) AS unique_rows,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS exposed_rows
FROM subsets LEFT JOIN sizes USING (mask)
GROUP BY column_set
