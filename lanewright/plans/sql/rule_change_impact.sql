WITH standard AS (${added_routes}),
issues AS (SELECT * EXCLUDE (step) FROM standard WHERE step <= 3),
after_issues AS (SELECT item, dest, source, s.sourcing FROM sourcing s UNION ALL FROM issues),
proposed AS (
    FROM issues
    UNION FROM (WITH sourcing AS (FROM after_issues) FROM (${collection_cascade}))
    UNION FROM (${relocation_sources})
    UNION FROM (${table_relocations})
)
SELECT *, 'insert' AS action FROM (FROM proposed EXCEPT SELECT * EXCLUDE (step) FROM standard)
UNION ALL
SELECT *, 'delete' FROM (SELECT * EXCLUDE (step) FROM standard EXCEPT FROM proposed)
