-- The keys of all eight tables after a daily run, with the step that added each row (0: standing).
WITH routes AS (
    SELECT item, dest, source, s.sourcing, 0 AS step FROM sourcing s
    UNION ALL FROM (${added_routes})
)
FROM (
    WITH sourcing AS (FROM routes)
    SELECT *, 0 AS step FROM plan_records
    UNION ALL BY NAME SELECT 'sourcing' AS target, * FROM routes
    UNION ALL BY NAME
    SELECT 'sourcingdraw' AS target, item, dest, source, a.sourcing, 8 AS step
    FROM (${sourcing_draw_insert}) a
    UNION ALL BY NAME
    SELECT 'sourcingyield' AS target, item, dest, source, a.sourcing, 9 AS step
    FROM (${sourcing_yield_insert}) a
    UNION ALL BY NAME
    SELECT 'sourcingrequirement' AS target, item, dest, source, a.sourcing, 11 AS step
    FROM (${sourcing_requirement_insert}) a
    UNION ALL BY NAME
    SELECT *, 'LOCAL:RES:' || res || '-202' AS cost,
           CASE target WHEN 'res' THEN 10 WHEN 'cost' THEN 12 WHEN 'costtier' THEN 13 ELSE 14 END
               AS step
    FROM (${added_lane_records})
)
