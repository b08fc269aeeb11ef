SELECT DISTINCT demand_id, d.item, d.loc, category, qty, eff,
       CASE WHEN i.item IS NULL THEN 'unknown_item'
            WHEN l.loc IS NULL THEN 'unknown_location'
            WHEN category IS NULL OR qty IS NULL THEN 'incomplete'
            WHEN loaded_at::DATE > eff THEN 'late'
            ELSE 'ok' END AS status,
       greatest(loaded_at::DATE - eff, 0)::INT AS days_late
FROM sku_demand d
LEFT JOIN item_master i ON i.item = d.item
LEFT JOIN loc_master l ON l.loc = d.loc
