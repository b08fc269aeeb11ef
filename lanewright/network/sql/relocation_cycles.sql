WITH RECURSIVE links AS (SELECT DISTINCT item, source, dest FROM sourcing WHERE source <> dest),
reach (item, a, b) AS (
    FROM links
    UNION
    SELECT r.item, r.a, l.dest FROM reach r JOIN links l ON l.item = r.item AND l.source = r.b
)
SELECT there.item, there.a AS loc, min(there.b) AS cycle_group, count(*) AS members
FROM reach there
JOIN reach back ON back.item = there.item AND back.a = there.b AND back.b = there.a
GROUP BY there.item, there.a
