WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (SELECT unnest(source_assets) AS source, target_asset AS target
                            FROM cost_ledger)
), assets AS (
    SELECT asset, max(seconds)::BIGINT AS seconds
    FROM (SELECT source AS asset, 0 AS seconds FROM links
          UNION ALL
          SELECT target_asset,
                 if(run_status = 'success' AND compute_seconds BETWEEN 0 AND 365 * 24 * 3600,
                    ceil(compute_seconds), 0)
          FROM cost_ledger)
    WHERE asset IS NOT NULL
    GROUP BY asset
), reach(start, asset) AS (
    SELECT asset, asset FROM assets
    UNION
    SELECT start, target FROM reach JOIN links ON source = asset
), grouped AS (
    SELECT there.asset, min(there.start) AS cycle_group
    FROM reach AS there JOIN reach AS back ON there.start = back.asset AND there.asset = back.start
    GROUP BY ALL
), durations AS (
    SELECT cycle_group, sum(seconds)::BIGINT AS group_seconds
    FROM grouped JOIN assets USING (asset)
    GROUP BY cycle_group
), waits AS (
    SELECT DISTINCT tail.cycle_group AS earlier, head.cycle_group AS later
    FROM links JOIN grouped AS tail ON source = tail.asset
               JOIN grouped AS head ON target = head.asset
    WHERE tail.cycle_group != head.cycle_group
), ways_in(cycle_group, seconds) AS (
    SELECT cycle_group, 0::BIGINT FROM durations
    UNION ALL
    SELECT later, max(seconds + group_seconds)
    FROM ways_in JOIN durations USING (cycle_group) JOIN waits ON earlier = cycle_group
    GROUP BY later
), ways_out(cycle_group, seconds) AS (
    SELECT cycle_group, 0::BIGINT FROM durations
    UNION ALL
    SELECT earlier, max(seconds + group_seconds)
    FROM ways_out JOIN durations USING (cycle_group) JOIN waits ON later = cycle_group
    GROUP BY earlier
), timed AS (
    SELECT cycle_group, group_seconds, max(ways_in.seconds) AS start_seconds,
           max(ways_in.seconds) + group_seconds AS stop, max(ways_out.seconds) AS rest
    FROM durations JOIN ways_in USING (cycle_group) JOIN ways_out USING (cycle_group)
    GROUP BY cycle_group, group_seconds
), awaited AS (
    SELECT later, first(earlier ORDER BY stop DESC, earlier) AS waits_for
    FROM waits JOIN timed ON earlier = cycle_group
    GROUP BY later
)
SELECT asset, cycle_group, group_seconds, start_seconds,
       max(stop) OVER () - stop - rest AS slack_seconds, slack_seconds = 0 AS is_critical, waits_for
FROM grouped JOIN timed USING (cycle_group) LEFT JOIN awaited ON later = cycle_group
