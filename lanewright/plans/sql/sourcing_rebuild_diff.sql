WITH standing AS (
    SELECT item, dest, source, min(s.sourcing) AS old_label FROM sourcing s GROUP BY ALL
),
rebuilt AS (
    SELECT item, dest, source, arg_min(r.sourcing, step) AS new_label
    FROM (${rebuilt_routes}) r
    GROUP BY ALL
)
SELECT item, dest, source,
       CASE WHEN old_label IS NULL THEN 'added' WHEN new_label IS NULL THEN 'dropped'
            ELSE 'kept' END AS change,
       old_label, new_label
FROM standing FULL JOIN rebuilt USING (item, dest, source)
