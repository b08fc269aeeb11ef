-- The daily rules strictly one after the other; each sees the table so far as "sourcing".
WITH after0 AS (SELECT item, dest, source, s.sourcing, 0 AS step FROM sourcing s),
after1 AS (FROM after0 UNION ALL SELECT *, 1 FROM (${exclusive_sources})),
after2 AS (
    WITH sourcing AS (FROM after1) FROM after1 UNION ALL SELECT *, 2 FROM (${max_distance_sources})
),
after3 AS (
    WITH sourcing AS (FROM after2)
    FROM after2 UNION ALL SELECT *, 3 FROM (${cheapest_source_fallback})
),
after4 AS (
    WITH sourcing AS (FROM after3) FROM after3 UNION ALL SELECT *, 4 FROM (${fixed_collections})
),
after5 AS (
    WITH sourcing AS (FROM after4) FROM after4 UNION ALL SELECT *, 5 FROM (${zip_collections})
)
FROM after5 WHERE step > 0 UNION ALL SELECT *, 6 FROM (${relocation_sources})
