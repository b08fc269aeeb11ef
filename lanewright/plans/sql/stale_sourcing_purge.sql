WITH routes AS (
    SELECT item, dest, source, s.sourcing, count(*) AS sourcing_rows FROM sourcing s GROUP BY ALL
),
ends AS (
    SELECT e.*, l.loc IS NULL AS is_unknown,
           NOT EXISTS (FROM sku k WHERE k.item = e.item AND k.loc = e.place) AS lacks_sku,
           l.loc_type = 3 AND NOT EXISTS (
               FROM sku_demand d WHERE d.item = e.item AND d.loc = e.place AND d.qty > 0
           ) AS lacks_demand
    FROM (SELECT *, unnest([source, dest]) AS place FROM routes) e
    LEFT JOIN loc_master l ON l.loc = e.place
),
judged AS (
    SELECT item, dest, source, e.sourcing,
           CASE WHEN item NOT IN (SELECT i.item FROM item_master i) THEN 'unknown_item'
                WHEN bool_or(is_unknown) THEN 'unknown_location'
                WHEN source = dest THEN 'self_supply'
                WHEN bool_or(lacks_sku) THEN 'no_sku'
                WHEN bool_or(lacks_demand) THEN 'no_demand' END AS reason,
           sourcing_rows
    FROM ends e
    GROUP BY item, dest, source, e.sourcing, sourcing_rows
)
SELECT j.*,
       (SELECT count(*) FROM plan_records p
        WHERE p.target IN ('sourcingdraw', 'sourcingyield', 'sourcingrequirement')
          AND p.item = j.item AND p.dest = j.dest AND p.source = j.source
          AND p.sourcing = j.sourcing) AS dependent_rows
FROM judged j
WHERE reason IS NOT NULL
