WITH named AS (
    SELECT item, loc, mandatory_loc AS source, 2 AS loc_type FROM source_limits
    UNION SELECT item, loc, exclusive_loc, 4 FROM source_limits WHERE de = 'E'
),
required AS (
    SELECT item, loc, source,
           bool_or(EXISTS (
               FROM source_limits g
               WHERE g.item = n.item AND g.loc = n.loc AND g.forbidden_loc = n.source
           )) AS forbidden,
           bool_or(EXISTS (FROM loc_master l WHERE l.loc = n.source AND l.loc_type = n.loc_type)
               AND EXISTS (FROM sku k WHERE k.item = n.item AND k.loc = n.source)
               AND EXISTS (FROM sku k WHERE k.item = n.item AND k.loc = n.loc)) AS usable
    FROM named n
    WHERE item IS NOT NULL AND loc IS NOT NULL AND source IS NOT NULL
    GROUP BY item, loc, source
)
SELECT item, loc, count(*) AS required_sources, count(*) FILTER (forbidden) AS also_forbidden,
       count(*) FILTER (NOT usable) AS unusable
FROM required
GROUP BY item, loc
HAVING required_sources > 1 OR also_forbidden > 0 OR unusable > 0
