SELECT * FROM (
    SELECT o.*, s.priority, s.source, s.dest, s.source AS site
    FROM (${orders}) o JOIN sourcing s ON o.category = 1 AND s.item = o.item AND s.dest = o.loc
    UNION ALL
    SELECT o.*, s.priority, s.source, s.dest, s.dest AS site
    FROM (${orders}) o JOIN sourcing s ON o.category = 10 AND s.item = o.item AND s.source = o.loc
)
QUALIFY row_number() OVER (PARTITION BY demand_id ORDER BY priority NULLS LAST, site) = 1
