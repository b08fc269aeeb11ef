SELECT source_pc, dest_pc, source_co, dest_co, max(distance) AS distance,
       max(cost_pallet) AS cost_pallet, max(eff) AS last_eff
FROM (${padded_quotes})
WHERE source_pc IS NOT NULL AND dest_pc IS NOT NULL
GROUP BY source_pc, dest_pc, source_co, dest_co
