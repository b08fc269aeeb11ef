SELECT DISTINCT source_pc, dest_pc, source_co, distance, cost_pallet
FROM (
    SELECT lpad(source_pc, 5, '0') AS source_pc, lpad(dest_pc, 5, '0') AS dest_pc, source_co,
           dest_co, max(distance) AS distance, max(cost_pallet) AS cost_pallet
    FROM lane_rates
    GROUP BY 1, 2, 3, 4
)
