WITH stock AS (
    SELECT item, loc, count(*) OVER (PARTITION BY loc) AS size
    FROM (SELECT DISTINCT item, loc FROM sku JOIN loc_master USING (loc) WHERE loc_type IN (2, 4))
)
SELECT a.loc AS site_a, b.loc AS site_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM stock a JOIN stock b ON a.item = b.item AND a.loc < b.loc
GROUP BY a.loc, b.loc, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
