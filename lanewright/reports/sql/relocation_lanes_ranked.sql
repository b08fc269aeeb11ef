WITH sites AS (${relocation_sites}),
entries AS (
    SELECT DISTINCT a.item, b.loc AS dest, a.loc AS source, max(r.distance) AS distance,
           max(r.cost_pallet) AS cost_pallet
    FROM sites a
    JOIN sites b ON b.item = a.item AND b.loc <> a.loc
    JOIN lane_rates r ON r.source_pc = a.postalcode AND r.dest_pc = b.postalcode
    WHERE a.role = 'SOURCE' AND b.role = 'DEST'
      AND (left(a.res, instr(a.res, 'AR') + 1) = left(b.res, instr(b.res, 'AR') + 1)
        OR left(a.res, instr(a.res, 'RU') + 1) = left(b.res, instr(b.res, 'RU') + 1))
    GROUP BY a.item, b.loc, a.loc, r.source_co, r.dest_co
    HAVING max(r.distance) < 800
)
SELECT e.*,
       row_number() OVER (
           PARTITION BY item, dest ORDER BY cost_pallet NULLS LAST, source, distance
       )::INT AS cost_rank,
       coalesce(cost_rank <= l.u_max_src, false) AS chosen
FROM entries e
JOIN loc_master l ON l.loc = e.dest
