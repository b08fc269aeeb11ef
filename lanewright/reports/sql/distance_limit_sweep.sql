WITH needs AS (
    SELECT coalesce(u_materialcode, 'UNKNOWN') AS material, max_distance, item, dest,
           count(DISTINCT source) FILTER (distance < max_distance) AS sources,
           min(cost) FILTER (distance < max_distance) AS best_cost
    FROM (SELECT *, unnest([100, 200, 400, 800, 1600]) AS max_distance FROM (${issue_candidates}))
    JOIN item_master USING (item)
    GROUP BY 1, 2, 3, 4
)
SELECT material, max_distance, count(*) AS pairs, count(*) FILTER (sources > 0) AS covered_pairs,
       count(*) FILTER (sources > 1) AS multi_source_pairs,
       coalesce(sum(best_cost), 0)::DECIMAL(20, 2) AS best_cost_total
FROM needs
GROUP BY material, max_distance
