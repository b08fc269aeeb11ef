WITH tried AS (
    SELECT k.item, k.loc, r.res, lpad(l.postalcode, 5, '0') AS postalcode,
           left(k.item, instr(k.item, 'AR') + 1) = left(r.res, instr(r.res, 'AR') + 1) AS by_ar,
           left(k.item, instr(k.item, 'RU') + 1) = left(r.res, instr(r.res, 'RU') + 1) AS by_ru
    FROM sku k
    JOIN item_master i ON i.item = k.item AND i.u_stock IN ('B', 'C')
    JOIN loc_master l ON l.loc = k.loc AND l.loc_type IN (2, 4) AND l.u_area = 'NA'
    JOIN site_rules r ON r.loc = k.loc AND r.kind = 'SITE' AND r.status = 1
    WHERE right(r.res, 8) IN ('ARSOURCE', 'RUSOURCE') OR right(r.res, 6) IN ('ARDEST', 'RUDEST')
)
SELECT DISTINCT item, loc, res, if(res LIKE '%DEST', 'DEST', 'SOURCE') AS role, postalcode,
       NOT (by_ar AND contains(item, 'AR') OR by_ru AND contains(item, 'RU')) AS loose
FROM tried
WHERE by_ar OR by_ru
