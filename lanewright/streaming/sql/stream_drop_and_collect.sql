WITH days AS (
    SELECT loc, category, eff, sum(qty)::DECIMAL(22, 2) AS qty FROM (${orders}) GROUP BY ALL
)
SELECT i.loc, i.eff AS issue_day, c.eff AS collection_day, i.qty AS issue_qty,
       c.qty AS collection_qty
FROM days i JOIN days c ON c.loc = i.loc AND c.eff BETWEEN i.eff AND i.eff + 2
WHERE i.category = 1 AND c.category = 10
