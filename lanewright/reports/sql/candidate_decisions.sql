WITH candidates AS (
    SELECT item, dest, source, bool_or(has_lane) AS has_lane, min(place)::INT AS best_rank,
           min(u_max_src) AS u_max_src
    FROM (${issue_candidates}) LEFT JOIN (${offers_in_reach}) USING (item, dest, source)
    GROUP BY item, dest, source
)
SELECT item, dest, source, best_rank,
       CASE WHEN EXISTS (
                FROM source_limits g
                WHERE g.item = c.item AND g.loc = c.dest AND g.mandatory_loc IS NOT NULL
            ) THEN 'mandatory_source'
            WHEN NOT has_lane THEN 'no_lane'
            WHEN best_rank IS NULL THEN 'too_far'
            WHEN u_max_src IS NULL OR u_max_src <= best_rank THEN 'outranked'
            WHEN EXISTS (
                FROM source_limits g
                WHERE g.item = c.item AND g.loc = c.dest AND g.forbidden_loc = c.source
            ) THEN 'forbidden'
            WHEN EXISTS (
                FROM sourcing s WHERE s.item = c.item AND s.dest = c.dest AND s.source = c.source
            ) THEN 'already_sourced'
            ELSE 'added' END AS outcome
FROM candidates c
