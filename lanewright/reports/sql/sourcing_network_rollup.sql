WITH described AS (
    SELECT s.item, dest, source, s.sourcing AS label, coalesce(l.u_area, 'UNKNOWN') AS area,
           coalesce(i.u_materialcode, 'UNKNOWN') AS material
    FROM sourcing s
    LEFT JOIN loc_master l ON l.loc = s.dest
    LEFT JOIN item_master i ON i.item = s.item
)
SELECT (3 - grouping(label) - grouping(area) - grouping(material))::INT AS level,
       label AS sourcing, area, material, count(*) AS sourcing_rows,
       count(DISTINCT (item, dest, source)) AS routes, count(DISTINCT (source, dest)) AS lanes,
       count(DISTINCT item) AS item_count
FROM described
GROUP BY ROLLUP (label, area, material)
