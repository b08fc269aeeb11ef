WITH matches AS (
    SELECT source, dest, rate_id, cost_pallet, source_pc = a.pc AND dest_pc = b.pc AS is_exact
    FROM (${lanes_in_use})
    LEFT JOIN (${padded_locations}) a ON a.loc = source
    LEFT JOIN (${padded_locations}) b ON b.loc = dest
    LEFT JOIN (FROM (${padded_quotes}) WHERE cost_pallet IS NOT NULL)
        ON left(source_pc, 3) = left(a.pc, 3) AND left(dest_pc, 3) = left(b.pc, 3)
    QUALIFY rank() OVER (PARTITION BY source, dest ORDER BY is_exact DESC) = 1
)
SELECT source, dest,
       CASE is_exact WHEN true THEN 'postal' WHEN false THEN 'zone' ELSE 'default' END AS basis,
       coalesce(max(cost_pallet), 999)::DECIMAL(10, 2) AS cost, count(DISTINCT rate_id) AS rates
FROM matches
GROUP BY source, dest, is_exact
