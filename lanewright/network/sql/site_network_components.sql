WITH RECURSIVE sites AS (SELECT loc FROM loc_master WHERE loc_type IN (2, 4)),
links AS (
    SELECT DISTINCT unnest([source, dest]) AS a, unnest([dest, source]) AS b
    FROM sourcing
    WHERE source IN (FROM sites) AND dest IN (FROM sites)
),
reach (loc, other) AS (
    SELECT loc, loc FROM sites UNION SELECT loc, b FROM reach JOIN links ON a = other
)
SELECT loc, min(other) AS component, count(*) AS sites FROM reach GROUP BY loc
