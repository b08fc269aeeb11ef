WITH priced AS (
    SELECT o.source, o.eff, o.qty, r.cost_pallet
    FROM (${routed_orders}) o
    LEFT JOIN (${padded_locations}) a ON a.loc = o.source
    LEFT JOIN (${padded_locations}) b ON b.loc = o.dest
    LEFT JOIN (FROM (${padded_quotes}) WHERE cost_pallet > 0) r
        ON r.source_pc = a.pc AND r.dest_pc = b.pc AND r.eff <= o.eff
    WHERE o.category = 1
    QUALIFY row_number() OVER (PARTITION BY o.demand_id ORDER BY r.eff DESC, r.rate_id DESC) = 1
)
SELECT source, date_trunc('month', eff)::DATE AS month, sum(qty)::DECIMAL(22, 2) AS qty,
       sum(if(cost_pallet IS NULL, qty, 0))::DECIMAL(22, 2) AS unpriced_qty,
       coalesce(sum(qty::DOUBLE * cost_pallet / 480), 0) AS spend
FROM priced
GROUP BY 1, 2
