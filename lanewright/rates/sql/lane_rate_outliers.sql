WITH quotes AS (
    SELECT DISTINCT rate_id, source_co, distance // 100 * 100 AS band, cost_pallet
    FROM lane_rates
    WHERE distance > 0 AND cost_pallet > 0
),
medians AS (
    SELECT source_co, band, list_sort(list(cost_pallet))[(count(*) + 1) // 2] AS median_cost
    FROM quotes
    GROUP BY source_co, band
    HAVING count(*) >= 5
)
SELECT rate_id, q.band, cost_pallet, median_cost,
       if(cost_pallet > median_cost, 'high', 'low') AS direction
FROM quotes q
JOIN medians m ON m.band = q.band AND m.source_co IS NOT DISTINCT FROM q.source_co
WHERE cost_pallet > 3 * median_cost OR 3 * cost_pallet < median_cost
