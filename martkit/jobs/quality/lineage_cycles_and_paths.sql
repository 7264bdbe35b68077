WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (SELECT unnest(source_assets) AS source, target_asset AS target
                            FROM cost_ledger)
    WHERE source IS NOT NULL AND target IS NOT NULL
), assets AS (
    SELECT * FROM (SELECT unnest(source_assets) AS asset FROM cost_ledger
                   UNION SELECT target_asset FROM cost_ledger)
    WHERE asset IS NOT NULL
), reach(start, asset) AS (
    SELECT asset, asset FROM assets
    UNION
    SELECT start, target FROM reach JOIN links ON source = asset
), grouped AS (
    SELECT there.asset, min(there.start) AS cycle_group, count(*) AS group_size
    FROM reach AS there JOIN reach AS back ON there.start = back.asset AND there.asset = back.start
    GROUP BY ALL
), origins AS (
    SELECT asset FROM reach JOIN grouped USING (asset)
    GROUP BY asset, group_size HAVING count(*) = group_size
), traced(asset, path) USING KEY (asset) AS (
    SELECT asset, [asset] FROM origins
    UNION ALL
    SELECT target, list_append(arg_min(path, source), target)
    FROM traced JOIN links ON source = asset
    WHERE target NOT IN (SELECT asset FROM recurring.traced)
    GROUP BY target
)
SELECT asset, cycle_group, group_size,
       group_size > 1 OR asset IN (SELECT source FROM links WHERE source = target) AS on_cycle,
       (len(path) - 1)::INT AS distance, path
FROM grouped JOIN traced USING (asset)
