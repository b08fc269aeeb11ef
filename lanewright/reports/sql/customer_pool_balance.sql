WITH weekly AS (
    SELECT loc, u_materialcode AS material, date_trunc('week', eff)::DATE AS week,
           sum(if(category = 1, qty, 0))::DECIMAL(22, 2) AS issued,
           sum(if(category = 10, qty, 0))::DECIMAL(22, 2) AS collected
    FROM (SELECT DISTINCT ON (demand_id) * FROM sku_demand)
    JOIN item_master USING (item)
    JOIN loc_master USING (loc)
    WHERE category IN (1, 10) AND qty IS NOT NULL AND loc_type = 3 AND u_materialcode IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *,
       (sum(issued - collected) OVER (PARTITION BY loc, material ORDER BY week))::DECIMAL(22, 2)
           AS balance
FROM weekly
