WITH transports AS (
    SELECT CASE WHEN a.loc_type IN (2, 4) AND b.loc_type = 3 THEN 'issue'
                WHEN a.loc_type = 3 AND b.loc_type IN (2, 4) THEN 'collect'
                WHEN a.loc_type IN (2, 4) AND b.loc_type IN (2, 4) AND source <> dest THEN 'relocate'
           END AS kind,
           item, source, dest, min(greatest(coalesce(minleadtime, 0), 0)) / 10080 AS weeks
    FROM sourcing JOIN loc_master a ON a.loc = source JOIN loc_master b ON b.loc = dest
    GROUP BY ALL
),
at_sites AS (
    SELECT kind, item, to_item, loc AS source, loc AS dest, unit_cost,
           greatest(coalesce(days, 0), 0) / 7 AS weeks
    FROM (
        SELECT 'repair' AS kind, inputitem AS item, outputitem AS to_item, loc, days, unit_cost
        FROM repair_options
        UNION ALL SELECT 'buy', item, item, loc, days, unit_cost FROM purchase_prices
    ) SEMI JOIN (FROM loc_master WHERE loc_type IN (2, 4)) USING (loc)
    WHERE unit_cost >= 0
    QUALIFY row_number() OVER (PARTITION BY kind, item, to_item, loc ORDER BY unit_cost, weeks) = 1
),
moves AS (
    SELECT *, item AS to_item,
           (SELECT coalesce(max(value), 10) FROM plan_records
            WHERE target = 'costtier' AND value >= 0
              AND cost = 'LOCAL:RES:' || t.source || '->' || t.dest || '-202') AS unit_cost
    FROM transports t WHERE kind IS NOT NULL
    UNION ALL BY NAME FROM at_sites
)
SELECT kind, item, to_item, source, dest, ceil(weeks)::INT AS weeks,
       unit_cost::DECIMAL(12, 3) AS unit_cost,
       CASE WHEN kind = 'repair' THEN (
           SELECT floor(coalesce(sum(capacity), 0) / 52)::BIGINT FROM production_yield y
           WHERE y.capacity > 0 AND outputitem = to_item AND loc = dest
       ) END AS capacity
FROM moves
WHERE item IN (SELECT item FROM item_master) AND to_item IN (SELECT item FROM item_master)
