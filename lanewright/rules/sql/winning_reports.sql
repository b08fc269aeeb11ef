SELECT item, dest, source, transittime, loaded_at,
       (CASE WHEN transittime < 1 THEN 0 ELSE round(transittime, 0) * 1440 END)::INT AS minleadtime
FROM transit_times
QUALIFY row_number() OVER (
    PARTITION BY item, dest, source ORDER BY loaded_at DESC, transittime DESC NULLS LAST
) = 1
