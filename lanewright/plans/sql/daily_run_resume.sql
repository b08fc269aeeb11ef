WITH planned AS (${final_records}),
counted AS (
    SELECT item, dest, source, p.sourcing,
           count(*) FILTER (target = 'sourcing') AS copies,
           count(*) FILTER (target = 'sourcingdraw') AS draws,
           count(*) FILTER (target = 'sourcingyield') AS yields,
           count(*) FILTER (target = 'sourcingrequirement') AS requirements
    FROM planned p
    GROUP BY item, dest, source, p.sourcing
),
pricing AS (
    SELECT cost, max(value) FILTER (target = 'costtier') AS tier_value,
           count(*) FILTER (target = 'rescost') AS links
    FROM planned
    GROUP BY cost
)
SELECT c.*, tier_value, coalesce(links, 0) AS resource_costs
FROM counted c
LEFT JOIN pricing ON cost = 'LOCAL:RES:' || source || '->' || dest || '-202'
WHERE copies > 0
