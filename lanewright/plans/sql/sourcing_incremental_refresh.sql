WITH cutoff AS (SELECT (max(eff) - 56)::TIMESTAMP FROM sku_demand),
earlier_demand AS (FROM sku_demand WHERE loaded_at < (FROM cutoff)),
earlier_rates AS (FROM lane_rates WHERE loaded_at < (FROM cutoff)),
old_plan AS (
    WITH sku_demand AS (FROM earlier_demand), lane_rates AS (FROM earlier_rates)
    SELECT * EXCLUDE (step) FROM (${rebuilt_routes})
),
new_plan AS (SELECT * EXCLUDE (step) FROM (${rebuilt_routes}))
SELECT *, 'insert' AS action FROM (FROM new_plan EXCEPT FROM old_plan)
UNION ALL
SELECT *, 'delete' FROM (FROM old_plan EXCEPT FROM new_plan)
