SELECT DISTINCT c.item, r.plant AS dest, c.source, 'COLL0FIXED' AS sourcing
FROM (${collection_rows}) c
JOIN site_rules r ON r.kind = 'FIXED' AND r.loc = c.source
SEMI JOIN loc_master l ON l.loc = r.plant
SEMI JOIN sku k ON k.item = c.item AND k.loc = r.plant
ANTI JOIN sourcing s ON s.item = c.item AND s.dest = r.plant
WHERE c.qty > 0
