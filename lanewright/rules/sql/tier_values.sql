-- A load of c cents costs c / 48 thousandths a unit; whole numbers keep the rounding exact.
SELECT 'LOCAL:RES:' || s.source || '->' || s.dest || '-202' AS cost,
       max(coalesce(
           sign(r.cost_pallet) * ((abs(r.cost_pallet * 100)::BIGINT + 24) // 48) * 0.001, 10
       ))::DECIMAL(12, 3) AS value
FROM sourcing s
JOIN loc_master a ON a.loc = s.source
JOIN loc_master b ON b.loc = s.dest
LEFT JOIN lane_rates r ON r.source_pc = a.postalcode AND r.dest_pc = b.postalcode
GROUP BY 1
