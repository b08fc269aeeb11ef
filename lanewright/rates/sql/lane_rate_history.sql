WITH daily AS (
    SELECT source_pc, dest_pc, source_co, dest_co, eff AS valid_from,
           arg_max(cost_pallet, rate_id) AS cost_pallet
    FROM (${padded_quotes}) q
    WHERE source_pc IS NOT NULL AND dest_pc IS NOT NULL AND q.cost_pallet >= 0
    GROUP BY ALL
),
changes AS (
    FROM daily
    QUALIFY cost_pallet IS DISTINCT FROM lag(cost_pallet) OVER (
        PARTITION BY source_pc, dest_pc, source_co, dest_co ORDER BY valid_from
    )
)
SELECT source_pc, dest_pc, source_co, dest_co, valid_from, lead(valid_from) OVER lane AS valid_to,
       cost_pallet, lag(cost_pallet) OVER lane AS previous_cost
FROM changes
WINDOW lane AS (PARTITION BY source_pc, dest_pc, source_co, dest_co ORDER BY valid_from)
