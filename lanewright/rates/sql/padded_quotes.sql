SELECT DISTINCT * REPLACE (lpad(source_pc, 5, '0') AS source_pc, lpad(dest_pc, 5, '0') AS dest_pc)
FROM lane_rates
