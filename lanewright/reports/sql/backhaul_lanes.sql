SELECT site, pc AS postalcode, date_trunc('week', eff)::DATE AS week,
       (sum(qty) FILTER (category = 1))::DECIMAL(22, 2) AS outbound_qty,
       (sum(qty) FILTER (category = 10))::DECIMAL(22, 2) AS return_qty,
       least(outbound_qty, return_qty) AS matched_qty
FROM (${routed_orders}) JOIN (${padded_locations}) USING (loc)
WHERE pc IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(DISTINCT category) = 2
