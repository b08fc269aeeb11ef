WITH routes AS (SELECT DISTINCT item, dest, source FROM sourcing),
served AS (
    SELECT o.*, r.source AS site
    FROM (${orders}) o JOIN routes r ON category = 1 AND r.item = o.item AND r.dest = o.loc
    UNION ALL
    SELECT o.*, r.dest
    FROM (${orders}) o JOIN routes r ON category = 10 AND r.item = o.item AND r.source = o.loc
),
shares AS (SELECT *, qty::DOUBLE / count(*) OVER (PARTITION BY demand_id) AS part FROM served)
SELECT site, date_trunc('week', eff)::DATE AS week, sum(if(category = 1, part, 0)) AS issued,
       sum(if(category = 10, part, 0)) AS collected
FROM shares
GROUP BY 1, 2
