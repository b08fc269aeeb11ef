WITH steps (step, name, target) AS (
    VALUES (1, 'exclusive_sources', 'sourcing'), (2, 'max_distance_sources', 'sourcing'),
           (3, 'cheapest_source_fallback', 'sourcing'), (4, 'fixed_collections', 'sourcing'),
           (5, 'zip_collections', 'sourcing'), (6, 'relocation_sources', 'sourcing'),
           (7, 'min_lead_time_update', 'sourcing'), (8, 'sourcing_draw_insert', 'sourcingdraw'),
           (9, 'sourcing_yield_insert', 'sourcingyield'), (10, 'transport_resource_insert', 'res'),
           (11, 'sourcing_requirement_insert', 'sourcingrequirement'),
           (12, 'cost_key_insert', 'cost'), (13, 'cost_tier_insert', 'costtier'),
           (14, 'resource_cost_insert', 'rescost')
),
planned AS (${final_records}),
sizes AS (SELECT target, step, count(*) AS n FROM planned GROUP BY target, step),
retimed AS (
    FROM (FROM planned WHERE target = 'sourcing') SEMI JOIN transit_times USING (item, dest, source)
)
SELECT s.step, s.name, s.target,
       coalesce(sum(n) FILTER (z.step < s.step), 0)::BIGINT AS rows_before,
       if(s.step = 7, (SELECT count(*) FROM retimed),
          coalesce(sum(n) FILTER (z.step = s.step), 0))::BIGINT AS rows_changed,
       coalesce(sum(n) FILTER (z.step <= s.step), 0)::BIGINT AS rows_after
FROM steps s LEFT JOIN sizes z ON z.target = s.target
GROUP BY s.step, s.name, s.target
