WITH placed AS (
    SELECT loc, loc_type, radians(lat) AS north, radians(lon) AS east
    FROM loc_master
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
)
SELECT c.loc, nearest.*
FROM placed c, LATERAL (
    SELECT p.loc AS plant,
           2 * 3958.8 * asin(sqrt(least(1,
               sin((p.north - c.north) / 2) ^ 2
               + cos(c.north) * cos(p.north) * sin((p.east - c.east) / 2) ^ 2
           ))) AS miles
    FROM placed p
    WHERE p.loc_type = 2
    ORDER BY round(miles, 3), plant
    LIMIT 1
) nearest
WHERE c.loc_type = 3
