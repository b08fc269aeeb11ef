WITH routes AS (SELECT item, dest, source, count(*) AS sourcing_rows FROM sourcing GROUP BY ALL),
tested AS (
    SELECT r.item, dest, source, sourcing_rows,
           bool_or(forbidden_loc = source) AS forbidden,
           bool_and(mandatory_loc <> source) AS not_mandatory,
           bool_and(exclusive_loc <> source) FILTER (de = 'E') AS not_exclusive
    FROM routes r JOIN source_limits g ON g.item = r.item AND g.loc = r.dest
    GROUP BY r.item, dest, source, sourcing_rows
)
SELECT item, dest, source, violation, sourcing_rows
FROM tested UNPIVOT (applies FOR violation IN (forbidden, not_mandatory, not_exclusive))
WHERE applies
