-- The four lane steps one after the other; each sees the records so far as "plan_records".
WITH standing AS (SELECT target, cost, value, false AS is_new FROM plan_records),
with_costs AS (FROM standing UNION ALL SELECT 'cost', cost, NULL, true FROM (${cost_key_insert})),
with_tiers AS (
    WITH plan_records AS (FROM with_costs)
    FROM with_costs UNION ALL SELECT 'costtier', cost, value, true FROM (${cost_tier_insert})
),
links AS (WITH plan_records AS (FROM with_tiers) FROM (${resource_cost_insert}))
SELECT target, cost[11:-5] AS res, value FROM with_tiers WHERE is_new
UNION ALL SELECT 'rescost', res, NULL FROM links
UNION ALL SELECT 'res', res, NULL FROM (${transport_resource_insert})
