SELECT item, dest, source, greatest(min(cost), 0)::DECIMAL(10, 2) AS cost, qty AS demand,
       (SELECT coalesce(sum(p.capacity), 0) FROM production_yield p
        WHERE p.outputitem = item AND p.loc = source AND p.capacity > 0)::DECIMAL(24, 2) AS capacity
FROM (${issue_candidates}) JOIN (${issue_volumes}) USING (item, dest)
GROUP BY item, dest, source, qty
