SELECT workflow, date_trunc('month', started_at)::DATE AS month_start, count(*) AS step_count,
       count(DISTINCT run_id) AS run_count, sum(estimated_cost_usd)::DECIMAL(24, 4) AS total_cost,
       sum(rows_processed)::BIGINT AS total_rows,
       (round((total_cost * 1000000)::HUGEINT / nullif(total_rows, 0))::BIGINT * 0.000001)
           ::DECIMAL(26, 6) AS cost_per_row,
       count(*) FILTER (bytes_scanned > 10737418240) AS heavy_steps
FROM cost_ledger
WHERE run_status = 'success'
GROUP BY workflow, month_start
