WITH codes AS (SELECT 'item' AS kind, item AS code FROM item_master UNION ALL SELECT 'loc', loc FROM loc_master),
used AS (
    SELECT DISTINCT unnest(['item', 'loc', 'loc']) AS kind, unnest([item, dest, source]) AS code
    FROM sourcing
),
fixes AS (
    SELECT u.kind, u.code, coalesce(known.code, tidy.code, u.code) AS fixed
    FROM used u
    LEFT JOIN codes known ON known.kind = u.kind AND known.code = u.code
    LEFT JOIN codes tidy ON tidy.kind = u.kind AND tidy.code =
        translate(trim(u.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
),
routes AS (
    SELECT concat_ws('|', item, dest, source, s.sourcing) AS old_route,
           concat_ws('|', i.fixed, d.fixed, o.fixed, s.sourcing) AS new_route,
           source || '->' || dest AS old_lane, o.fixed || '->' || d.fixed AS new_lane
    FROM sourcing s
    JOIN fixes i ON i.kind = 'item' AND i.code = item
    JOIN fixes d ON d.kind = 'loc' AND d.code = dest
    JOIN fixes o ON o.kind = 'loc' AND o.code = source
),
moves AS (
    SELECT unnest(['sourcing', 'sourcingdraw', 'sourcingyield', 'sourcingrequirement']) AS target,
           old_route AS old_key, new_route AS new_key
    FROM routes
    UNION SELECT 'res', old_lane, new_lane FROM routes
    UNION SELECT unnest(['cost', 'costtier', 'rescost']),
                 'LOCAL:RES:' || old_lane || '-202', 'LOCAL:RES:' || new_lane || '-202'
    FROM routes
),
held AS (
    FROM (${record_keys}) UNION ALL SELECT 'sourcing', old_route, count(*) FROM routes GROUP BY ALL
)
SELECT m.target, old_key, new_key,
       if(taken.n IS NULL AND old_key = min(old_key) OVER (PARTITION BY m.target, new_key),
          'renamed', 'merged') AS action,
       own.n AS records
FROM moves m
JOIN held own ON own.target = m.target AND own.record_key = old_key
LEFT JOIN held taken ON taken.target = m.target AND taken.record_key = new_key
WHERE old_key <> new_key
