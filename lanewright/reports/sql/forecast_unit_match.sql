WITH forecast AS (
    SELECT dmdunit AS item, loc, max(u_dfu_grp) AS u_dfu_grp, true AS is_forecast
    FROM forecast_units
    WHERE dmdgroup IN ('ISS', 'CPU')
    GROUP BY dmdunit, loc
),
demand AS (SELECT item, dest AS loc, qty FROM (${issue_volumes}))
SELECT item, loc,
       CASE WHEN is_forecast IS NULL THEN 'demand_only'
            WHEN qty IS NULL THEN 'forecast_only'
            ELSE 'both' END AS status,
       u_dfu_grp, qty
FROM forecast FULL JOIN demand USING (item, loc)
WHERE item IS NOT NULL AND loc IN (SELECT l.loc FROM loc_master l WHERE loc_type = 3)
