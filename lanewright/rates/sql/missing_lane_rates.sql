WITH wanted AS (
    SELECT a.pc AS source_pc, b.pc AS dest_pc, item, dest, count(DISTINCT source) AS plants
    FROM (${issue_candidates})
    JOIN (${padded_locations}) a ON a.loc = source
    JOIN (${padded_locations}) b ON b.loc = dest
    WHERE a.pc IS NOT NULL AND b.pc IS NOT NULL
    GROUP BY ALL
),
priced AS (FROM (${padded_quotes}) WHERE cost_pallet IS NOT NULL)
SELECT source_pc, dest_pc, sum(plants)::BIGINT AS candidates, count(DISTINCT dest) AS customers,
       sum(qty)::DECIMAL(22, 2) AS qty,
       (SELECT max(cost_pallet) FROM priced p
        WHERE p.source_pc = w.dest_pc AND p.dest_pc = w.source_pc) AS reverse_cost
FROM wanted w
JOIN (${issue_volumes}) USING (item, dest)
ANTI JOIN priced USING (source_pc, dest_pc)
GROUP BY source_pc, dest_pc
