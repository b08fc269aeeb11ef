WITH quotes AS (
    SELECT *, loaded_at < (SELECT (max(eff) - 56)::TIMESTAMP FROM lane_rates) AS is_earlier
    FROM (${padded_quotes})
    WHERE source_pc IS NOT NULL AND dest_pc IS NOT NULL AND cost_pallet >= 0
)
SELECT source_pc, dest_pc, source_co, dest_co, rate_id, distance, cost_pallet, eff,
       CASE WHEN is_earlier THEN 'unchanged' WHEN bool_or(is_earlier) OVER lane THEN 'updated'
            ELSE 'inserted' END AS action
FROM quotes
WINDOW lane AS (PARTITION BY source_pc, dest_pc, source_co, dest_co)
QUALIFY row_number() OVER (lane ORDER BY eff DESC, rate_id DESC) = 1
