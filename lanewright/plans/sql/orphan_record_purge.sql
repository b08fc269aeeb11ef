SELECT target, record_key, n AS rows_before, if(problem = 'orphan', 0, n) AS rows_after
FROM (${record_keys}) LEFT JOIN (${dependent_integrity}) USING (target, record_key)
