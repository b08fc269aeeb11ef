SELECT *,
       row_number() OVER (
           PARTITION BY item, dest ORDER BY cost, source, distance NULLS LAST
       )::INT AS cost_rank
FROM (
    SELECT d.item, d.dest, p.source, c.source_pc IS NOT NULL AS has_lane, c.distance,
           coalesce(c.cost_pallet, 999)::DECIMAL(10, 2) AS cost
    FROM (${issue_demand}) d
    JOIN (${producing_plants}) p ON p.item = d.item
    LEFT JOIN (${lane_costs}) c ON c.source_pc = p.source_pc AND c.dest_pc = d.dest_pc
    WHERE EXISTS (
        FROM forecast_units f
        WHERE f.dmdunit = d.item AND f.loc = d.dest AND f.dmdgroup IN ('ISS', 'CPU')
    )
)
