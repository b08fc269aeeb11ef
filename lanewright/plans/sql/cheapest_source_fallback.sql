SELECT item, dest, source, 'ISS3CLOSEST' AS sourcing
FROM (${issue_candidates}) ANTI JOIN sourcing USING (item, dest)
WHERE cost_rank = 1
