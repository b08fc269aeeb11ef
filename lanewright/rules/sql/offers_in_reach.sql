SELECT c.item, c.dest, c.source, l.u_max_src,
       row_number() OVER (PARTITION BY c.item, c.dest ORDER BY c.cost, c.source) AS place
FROM (${issue_candidates}) c
JOIN loc_master l ON l.loc = c.dest
WHERE c.distance < l.u_max_dist
