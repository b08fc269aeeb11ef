WITH proposed AS (
    SELECT g.item, g.loc AS dest, g.exclusive_loc AS source
    FROM source_limits g JOIN loc_master l ON l.loc = g.exclusive_loc
    WHERE l.loc_type = 4 AND g.de = 'E'
    UNION
    SELECT g.item, g.loc, g.mandatory_loc
    FROM source_limits g JOIN loc_master l ON l.loc = g.mandatory_loc
    WHERE l.loc_type = 2
)
SELECT p.*, 'ISS1EXCL' AS sourcing
FROM proposed p
SEMI JOIN sku a ON a.item = p.item AND a.loc = p.source
SEMI JOIN sku b ON b.item = p.item AND b.loc = p.dest
ANTI JOIN sourcing s ON s.item = p.item AND s.dest = p.dest
