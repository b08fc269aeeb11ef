SELECT DISTINCT source, dest, source || '->' || dest AS res, 'LOCAL:RES:' || res || '-202' AS cost
FROM sourcing
