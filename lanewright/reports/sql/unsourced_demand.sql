WITH routes AS (
    SELECT item, dest, source FROM sourcing UNION SELECT item, dest, source FROM (${added_routes})
),
waiting AS (
    SELECT o.item, o.loc, o.category, sum(o.qty)::DECIMAL(22, 2) AS qty
    FROM (${orders}) o
    WHERE o.item IS NOT NULL AND o.loc IS NOT NULL
      AND (category = 1 AND NOT EXISTS (FROM routes r WHERE r.item = o.item AND r.dest = o.loc)
        OR category = 10 AND NOT EXISTS (FROM routes r WHERE r.item = o.item AND r.source = o.loc))
    GROUP BY ALL
)
SELECT w.*,
       CASE WHEN l.loc_type IS DISTINCT FROM 3 THEN 'not_customer'
            WHEN i.u_stock IS DISTINCT FROM if(category = 1, 'C', 'A') THEN 'wrong_stock'
            WHEN category = 10 THEN 'no_collection_plant'
            WHEN NOT EXISTS (
                FROM forecast_units f
                WHERE f.dmdunit = w.item AND f.loc = w.loc AND f.dmdgroup IN ('ISS', 'CPU')
            ) THEN 'no_forecast_unit'
            ELSE 'no_producer' END AS reason
FROM waiting w
LEFT JOIN loc_master l ON l.loc = w.loc
LEFT JOIN item_master i ON i.item = w.item
