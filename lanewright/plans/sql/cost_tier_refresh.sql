WITH standing AS (
    SELECT cost, max(value) AS old_value, true AS stands
    FROM plan_records
    WHERE target = 'costtier' AND cost IS NOT NULL
    GROUP BY cost
)
SELECT cost, old_value, coalesce(fresh.value, old_value) AS value,
       CASE WHEN stands IS NULL THEN 'inserted'
            WHEN fresh.value IS NULL THEN 'untouched'
            WHEN fresh.value = old_value THEN 'unchanged'
            ELSE 'updated' END AS action
FROM standing FULL JOIN (${tier_values}) fresh USING (cost)
