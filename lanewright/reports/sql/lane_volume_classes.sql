WITH ranked AS (
    SELECT *, row_number() OVER falling AS position,
           (sum(qty) OVER falling)::DECIMAL(22, 2) AS cumulative_qty, sum(qty) OVER () AS overall
    FROM (SELECT source, dest, sum(qty)::DECIMAL(22, 2) AS qty FROM (${routed_orders}) GROUP BY ALL)
    WINDOW falling AS (ORDER BY qty DESC, source, dest)
)
SELECT * EXCLUDE (overall),
       CASE WHEN (cumulative_qty - qty) * 100 < overall * 80 THEN 'A'
            WHEN (cumulative_qty - qty) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS volume_class
FROM ranked
