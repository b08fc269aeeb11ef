WITH after0 AS (SELECT item, dest, source, s.sourcing, 0 AS step FROM sourcing s),
after1 AS (FROM after0 UNION ALL SELECT *, 1 FROM (${fixed_collections})),
after2 AS (
    WITH sourcing AS (FROM after1) FROM after1 UNION ALL SELECT *, 2 FROM (${unmatched_collections})
),
after3 AS (
    WITH sourcing AS (FROM after2) FROM after2 UNION ALL SELECT *, 3 FROM (${zip_collections})
)
SELECT * EXCLUDE (step) FROM after3 WHERE step > 0
