WITH priced AS (
    SELECT item, dest, source, coalesce(max(cost_pallet), 999) AS cost
    FROM sourcing
    LEFT JOIN (${padded_locations}) a ON a.loc = source
    LEFT JOIN (${padded_locations}) b ON b.loc = dest
    LEFT JOIN (${padded_quotes}) ON source_pc = a.pc AND dest_pc = b.pc
    GROUP BY item, dest, source
),
firsts AS (
    SELECT *, lead(cost) OVER choice AS second_cost
    FROM priced JOIN (${issue_volumes}) USING (item, dest)
    WINDOW choice AS (PARTITION BY item, dest ORDER BY cost, source)
    QUALIFY row_number() OVER choice = 1
)
SELECT source, count(*) AS pairs, sum(qty)::DECIMAL(22, 2) AS qty,
       count(*) FILTER (second_cost IS NULL) AS stranded_pairs,
       sum(if(second_cost IS NULL, qty, 0))::DECIMAL(22, 2) AS stranded_qty,
       coalesce(sum(qty::DOUBLE * (second_cost - cost) / 480), 0) AS extra_cost
FROM firsts
GROUP BY source
