SELECT DISTINCT p.outputitem AS item, p.loc AS source, lpad(l.postalcode, 5, '0') AS source_pc,
       EXISTS (FROM sku k WHERE k.item = p.outputitem AND k.loc = p.loc) AS has_sku
FROM production_yield p
JOIN item_master i ON i.item = p.outputitem AND i.u_stock = 'C'
JOIN loc_master l ON l.loc = p.loc AND l.loc_type = 2
