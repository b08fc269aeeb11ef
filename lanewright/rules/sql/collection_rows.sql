SELECT d.item, d.loc AS source, l.postalcode, d.qty
FROM sku_demand d
JOIN item_master i ON i.item = d.item AND i.u_stock = 'A'
JOIN loc_master l ON l.loc = d.loc AND l.loc_type = 3
WHERE d.category = 10
