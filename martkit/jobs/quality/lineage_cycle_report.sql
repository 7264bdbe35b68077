WITH RECURSIVE links AS (
    SELECT source, target, count(DISTINCT ledger_id) AS steps
    FROM (SELECT ledger_id, unnest(source_assets) AS source, target_asset AS target
          FROM cost_ledger)
    WHERE source IS NOT NULL AND target IS NOT NULL
    GROUP BY ALL
), reach(start, asset) AS (
    SELECT source, target FROM links
    UNION
    SELECT start, target FROM reach JOIN links ON source = asset
), grouped AS (
    SELECT there.asset, min(there.start) AS cycle_group
    FROM reach AS there JOIN reach AS back ON there.start = back.asset AND there.asset = back.start
    GROUP BY ALL
), inner_links AS (
    SELECT links.*, tail.cycle_group
    FROM links JOIN grouped AS tail ON source = tail.asset
               JOIN grouped AS head ON target = head.asset AND tail.cycle_group = head.cycle_group
), traced(asset, path) USING KEY (asset) AS (
    SELECT DISTINCT cycle_group, [cycle_group] FROM grouped
    UNION ALL
    SELECT target, list_append(arg_min(path, source), target)
    FROM traced JOIN inner_links ON source = asset
    WHERE target NOT IN (SELECT asset FROM recurring.traced)
    GROUP BY target
), described AS (
    SELECT cycle_group, count(DISTINCT source) AS group_size, count(*) AS link_count,
           first(path ORDER BY len(path), source) FILTER (target = cycle_group) AS way_round,
           min({'steps': steps, 'source': source, 'target': target}) AS weakest
    FROM inner_links JOIN traced ON source = asset
    GROUP BY cycle_group
)
SELECT cycle_group, group_size, link_count, len(way_round)::INT AS loop_length,
       array_to_string(list_append(way_round, cycle_group), ' -> ') AS loop,
       weakest.source AS weakest_source, weakest.target AS weakest_target,
       weakest.steps AS weakest_steps
FROM described
