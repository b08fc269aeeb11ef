WITH deleted AS (SELECT DISTINCT item, dest, source, sourcing_rows FROM (${limit_violations})),
staying AS (FROM sourcing ANTI JOIN deleted USING (item, dest, source)),
bereft AS (SELECT DISTINCT item, dest FROM deleted ANTI JOIN staying USING (item, dest)),
proposed AS (
    WITH sourcing AS (FROM staying)
    SELECT item, dest, source, 0 AS cost_rank FROM (${exclusive_sources})
    UNION ALL SELECT item, dest, source, cost_rank FROM (${issue_candidates})
),
barred AS (WITH sourcing AS (FROM proposed) FROM (${limit_violations})),
added AS (
    SELECT item, dest, source, if(cost_rank = 0, 'ISS1EXCL', 'ISS3CLOSEST') AS label
    FROM proposed SEMI JOIN bereft USING (item, dest) ANTI JOIN barred USING (item, dest, source)
    QUALIFY cost_rank = min(cost_rank) OVER (PARTITION BY item, dest)
)
SELECT item, dest, source, 'added' AS action, label AS sourcing, 1::BIGINT AS sourcing_rows FROM added
UNION ALL SELECT item, dest, source, 'deleted', NULL, sourcing_rows FROM deleted
UNION ALL SELECT item, dest, NULL, 'stranded', NULL, 0 FROM bereft ANTI JOIN added USING (item, dest)
