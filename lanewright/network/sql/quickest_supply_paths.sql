WITH RECURSIVE links AS (
    SELECT item, source, dest, min(greatest(coalesce(minleadtime, 0), 0)) AS minutes
    FROM sourcing
    GROUP BY item, source, dest
),
best (item, loc, path) USING KEY (item, loc) AS (
    SELECT DISTINCT outputitem, loc, {minutes: 0::BIGINT, legs: 0, origin: loc}
    FROM production_yield
    UNION ALL
    SELECT tried.*
    FROM (
        SELECT l.item, l.dest,
               min({minutes: b.path.minutes + l.minutes, legs: b.path.legs + 1,
                    origin: b.path.origin}) AS path
        FROM best b JOIN links l ON l.item = b.item AND l.source = b.loc
        GROUP BY l.item, l.dest
    ) tried
    LEFT JOIN recurring.best known ON known.item = tried.item AND known.loc = tried.dest
    WHERE known.loc IS NULL OR tried.path < known.path
)
SELECT item, loc, path.origin, path.minutes, path.legs
FROM (SELECT DISTINCT item, unnest([source, dest]) AS loc FROM links)
LEFT JOIN best USING (item, loc)
