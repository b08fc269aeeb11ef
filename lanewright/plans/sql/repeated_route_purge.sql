SELECT item, dest, source, r.sourcing, count(*) AS rows_kept,
       sum(copies - 1)::BIGINT AS rows_deleted
FROM (SELECT *, count(*) AS copies FROM sourcing GROUP BY ALL) r
GROUP BY item, dest, source, r.sourcing
HAVING max(copies) > 1
