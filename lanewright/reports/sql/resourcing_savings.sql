WITH demand AS (
    FROM (${issue_volumes}) d
    WHERE NOT EXISTS (
        FROM source_limits g
        WHERE g.item = d.item AND g.loc = d.dest
          AND (g.mandatory_loc IS NOT NULL OR g.exclusive_loc IS NOT NULL)
    )
),
options AS (
    SELECT item, dest, qty, source, true AS stands FROM demand JOIN sourcing USING (item, dest)
    UNION
    SELECT d.item, d.dest, d.qty, p.loc, false
    FROM demand d
    JOIN production_yield p ON p.outputitem = d.item
    SEMI JOIN loc_master l ON l.loc = p.loc AND l.loc_type = 2
    ANTI JOIN source_limits g ON g.item = d.item AND g.loc = d.dest AND g.forbidden_loc = p.loc
),
cheapest AS (
    SELECT item, dest, qty, stands, source, max(cost_pallet) AS cost
    FROM options
    JOIN (${padded_locations}) a ON a.loc = source
    JOIN (${padded_locations}) b ON b.loc = dest
    JOIN (${padded_quotes}) ON source_pc = a.pc AND dest_pc = b.pc AND cost_pallet > 0
    GROUP BY item, dest, qty, stands, source
    QUALIFY row_number() OVER (PARTITION BY item, dest, stands ORDER BY cost, source) = 1
)
SELECT item, dest, c.qty, c.source AS current_source, c.cost AS current_cost,
       b.source AS best_source, b.cost AS best_cost,
       c.qty::DOUBLE * (c.cost - b.cost) / 480 AS saving
FROM cheapest c JOIN cheapest b USING (item, dest)
WHERE c.stands AND NOT b.stands AND b.cost < c.cost
