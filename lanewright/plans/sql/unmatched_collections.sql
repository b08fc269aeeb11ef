WITH waiting AS (
    SELECT DISTINCT item, source, postalcode
    FROM (${collection_rows}) ANTI JOIN sourcing USING (item, source)
    WHERE qty > 0
),
priced AS (
    SELECT w.item, k.loc AS dest, w.source, coalesce(max(r.cost_pallet), 999) AS cost
    FROM waiting w
    JOIN sku k ON k.item = w.item
    JOIN loc_master l ON l.loc = k.loc AND l.loc_type = 2
    LEFT JOIN lane_rates r ON r.source_pc = w.postalcode AND r.dest_pc = l.postalcode
    GROUP BY w.item, k.loc, w.source, r.source_co, r.dest_co
)
SELECT item, dest, first(source ORDER BY cost, source) AS source, 'COLL1UNMATCHED' AS sourcing
FROM priced
GROUP BY item, dest
