WITH totals AS (
    SELECT item, source, postalcode, sum(qty)::DECIMAL(22, 2) AS qty
    FROM (${collection_rows}) ANTI JOIN sourcing USING (item, source)
    GROUP BY item, source, postalcode
)
SELECT DISTINCT t.item, r.plant AS dest, t.source, t.qty
FROM totals t
JOIN site_rules r ON r.kind = 'ZIP' AND lpad(r.postalcode, 5, '0') = lpad(t.postalcode, 5, '0')
SEMI JOIN sku k ON k.item = t.item AND k.loc = r.plant
WHERE t.qty > 0
