SELECT item, loc AS dest, sum(qty)::DECIMAL(22, 2) AS qty
FROM (${orders})
WHERE category = 1
GROUP BY item, loc
