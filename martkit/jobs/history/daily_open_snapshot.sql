WITH snapshots AS (
    SELECT *, day = last_day(day) AS month_end
    FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days(day)
    JOIN job_change_log ON changed_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, job_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT date_trunc('month', day)::DATE AS month_start, job_title_short, count(*) AS job_days,
       count(*) FILTER (month_end) AS open_at_month_end,
       count(*) FILTER (month_end AND salary_year_avg > 150000) AS high_pay_at_month_end,
       sum(salary_year_avg) FILTER (month_end)::BIGINT AS salary_at_month_end
FROM snapshots
WHERE operation_type <> 'DELETE'
GROUP BY ALL
