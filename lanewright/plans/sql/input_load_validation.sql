WITH cells (table_name, column_name, master, codes) AS (
    SELECT 'sku', 'item', 'item', list(item) FROM sku
    UNION ALL SELECT 'sku', 'loc', 'loc', list(loc) FROM sku
    UNION ALL SELECT 'sku_demand', 'item', 'item', list(item) FROM sku_demand
    UNION ALL SELECT 'sku_demand', 'loc', 'loc', list(loc) FROM sku_demand
    UNION ALL SELECT 'forecast_units', 'dmdunit', 'item', list(dmdunit) FROM forecast_units
    UNION ALL SELECT 'forecast_units', 'loc', 'loc', list(loc) FROM forecast_units
    UNION ALL SELECT 'production_yield', 'outputitem', 'item', list(outputitem)
        FROM production_yield
    UNION ALL SELECT 'production_yield', 'loc', 'loc', list(loc) FROM production_yield
    UNION ALL SELECT 'source_limits', 'item', 'item', list(item) FROM source_limits
    UNION ALL SELECT 'source_limits', 'loc', 'loc', list(loc) FROM source_limits
    UNION ALL SELECT 'source_limits', 'exclusive_loc', 'loc', list(exclusive_loc) FROM source_limits
    UNION ALL SELECT 'source_limits', 'mandatory_loc', 'loc', list(mandatory_loc) FROM source_limits
    UNION ALL SELECT 'source_limits', 'forbidden_loc', 'loc', list(forbidden_loc) FROM source_limits
    UNION ALL SELECT 'transit_times', 'item', 'item', list(item) FROM transit_times
    UNION ALL SELECT 'transit_times', 'dest', 'loc', list(dest) FROM transit_times
    UNION ALL SELECT 'transit_times', 'source', 'loc', list(source) FROM transit_times
    UNION ALL SELECT 'site_rules', 'loc', 'loc', list(loc) FROM site_rules
    UNION ALL SELECT 'site_rules', 'plant', 'loc', list(plant) FROM site_rules
    UNION ALL SELECT 'sourcing', 'item', 'item', list(item) FROM sourcing
    UNION ALL SELECT 'sourcing', 'dest', 'loc', list(dest) FROM sourcing
    UNION ALL SELECT 'sourcing', 'source', 'loc', list(source) FROM sourcing
),
masters (master, code) AS (
    SELECT 'item', item FROM item_master UNION ALL SELECT 'loc', loc FROM loc_master
),
checked AS (
    SELECT table_name, column_name, c.code IS NULL AS is_missing,
           c.code IS NOT NULL AND exact.code IS NULL AS is_unknown, tidy.code IS NOT NULL AS fits
    FROM (SELECT * EXCLUDE (codes), unnest(codes) AS code FROM cells) c
    LEFT JOIN masters exact ON exact.master = c.master AND exact.code = c.code
    LEFT JOIN masters tidy ON tidy.master = c.master AND tidy.code = translate(
        trim(c.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
)
SELECT table_name, column_name, count(is_missing) AS total_rows,
       count(*) FILTER (is_missing) AS missing_rows, count(*) FILTER (is_unknown) AS unknown_rows,
       count(*) FILTER (is_unknown AND fits) AS repairable_rows
FROM (SELECT table_name, column_name FROM cells) LEFT JOIN checked USING (table_name, column_name)
GROUP BY table_name, column_name
