WITH expected AS (
    SELECT unnest(['sourcingdraw', 'sourcingyield', 'sourcingrequirement']) AS target,
           concat_ws('|', item, dest, source, s.sourcing) AS record_key
    FROM sourcing s
    UNION SELECT 'res', res FROM (${lanes_in_use})
    UNION SELECT unnest(['cost', 'costtier', 'rescost']), cost FROM (${lanes_in_use})
),
recorded AS (${record_keys})
SELECT target, record_key,
       CASE WHEN n IS NULL THEN 'missing' WHEN is_expected IS NULL THEN 'orphan'
            WHEN n > 1 THEN 'repeated' END AS problem,
       coalesce(n, 0) AS records
FROM (SELECT *, true AS is_expected FROM expected) FULL JOIN recorded USING (target, record_key)
WHERE problem IS NOT NULL
