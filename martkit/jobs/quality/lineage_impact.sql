WITH RECURSIVE links AS (
    SELECT DISTINCT unnest(source_assets) AS source, target_asset AS target FROM cost_ledger
), edges AS (
    SELECT 'downstream' AS direction, source, target FROM links
    UNION ALL
    SELECT 'upstream', target, source FROM links
), reached(direction, asset, distance) USING KEY (direction, asset) AS (
    SELECT unnest(['downstream', 'upstream']), 'job_postings_fact.salary_year_avg', 0
    UNION ALL
    SELECT DISTINCT e.direction, target, r.distance + 1
    FROM reached r
    JOIN edges e ON e.direction = r.direction AND source = r.asset
    ANTI JOIN recurring.reached seen ON seen.direction = e.direction AND seen.asset = target
    WHERE target IS NOT NULL
)
SELECT direction, asset, distance, count(DISTINCT workflow) AS writer_workflows
FROM reached LEFT JOIN cost_ledger ON target_asset = asset
WHERE distance > 0
GROUP BY ALL
