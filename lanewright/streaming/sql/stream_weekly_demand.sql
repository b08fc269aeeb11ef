WITH dated AS (
    SELECT DISTINCT demand_id, item, category, qty, date_trunc('week', eff)::DATE AS week,
           loaded_at >= week + INTERVAL 14 DAY AS late
    FROM sku_demand
    WHERE item IS NOT NULL AND category IN (1, 10)
)
SELECT item, category, week, count(*) FILTER (NOT late) AS demand_rows,
       coalesce(sum(qty) FILTER (NOT late), 0)::DECIMAL(22, 2) AS qty,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(qty) FILTER (late), 0)::DECIMAL(22, 2) AS late_qty
FROM dated
GROUP BY item, category, week
