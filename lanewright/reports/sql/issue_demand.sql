SELECT DISTINCT d.item, d.loc AS dest, i.u_materialcode AS matcode, l.u_max_dist, l.u_max_src,
       lpad(l.postalcode, 5, '0') AS dest_pc,
       EXISTS (
           FROM source_limits g
           WHERE g.item = d.item AND g.loc = d.loc AND g.mandatory_loc IS NOT NULL
       ) AS has_mandatory
FROM sku_demand d
JOIN item_master i ON i.item = d.item AND i.u_stock = 'C'
JOIN loc_master l ON l.loc = d.loc AND l.loc_type = 3
WHERE d.category = 1 AND d.qty > 0
