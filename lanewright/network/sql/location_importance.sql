WITH RECURSIVE links AS (
    SELECT dest, source,
           count(DISTINCT item) / sum(count(DISTINCT item)) OVER (PARTITION BY dest) AS part
    FROM sourcing
    WHERE source <> dest
    GROUP BY dest, source
),
nodes AS (
    SELECT loc, count(*) OVER () AS n, loc NOT IN (SELECT dest FROM links) AS is_dangling
    FROM (SELECT DISTINCT unnest([source, dest]) AS loc FROM links)
),
scores (iteration, loc, is_dangling, score) AS (
    SELECT 0, loc, is_dangling, 1 / n FROM nodes
    UNION ALL
    SELECT s.iteration + 1, loc, s.is_dangling,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(s.is_dangling, score, 0)) OVER () / n)
    FROM scores s
    JOIN nodes USING (loc)
    LEFT JOIN (
        SELECT source AS loc, sum(score * part) AS received
        FROM scores JOIN links ON dest = scores.loc
        GROUP BY source
    ) USING (loc)
    WHERE s.iteration < 20
)
SELECT loc, score FROM scores WHERE iteration = 20
