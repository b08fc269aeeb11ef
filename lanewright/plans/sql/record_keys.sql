-- Each key of the seven dependent tables, with its number of rows.
SELECT target,
       CASE WHEN target IN ('sourcingdraw', 'sourcingyield', 'sourcingrequirement')
                THEN concat(item, '|', dest, '|', source, '|', p.sourcing)
            WHEN target = 'res' THEN coalesce(res, '')
            WHEN target IN ('cost', 'costtier', 'rescost') THEN coalesce(cost, '')
       END AS record_key,
       count(*) AS n
FROM plan_records p
WHERE record_key IS NOT NULL
GROUP BY 1, 2
