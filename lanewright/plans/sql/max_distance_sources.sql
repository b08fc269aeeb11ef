SELECT DISTINCT o.item, o.dest, o.source, 'ISS2MAXDISTSRC' AS sourcing
FROM (${offers_in_reach}) o
ANTI JOIN source_limits m ON m.item = o.item AND m.loc = o.dest AND m.mandatory_loc IS NOT NULL
ANTI JOIN source_limits f ON f.item = o.item AND f.loc = o.dest AND f.forbidden_loc = o.source
ANTI JOIN sourcing s ON s.item = o.item AND s.dest = o.dest AND s.source = o.source
WHERE o.place < o.u_max_src
