-- The constants are the standard values of a new route.
WITH routes AS (
    FROM sourcing
    UNION ALL BY NAME
    SELECT item, dest, source, 'TRUCK' AS transmode, DATE '1970-01-01' AS eff, 1 AS factor,
           ' ' AS arrivcal, 0 AS majorshipqty, 0 AS minorshipqty, 1 AS enabledyndepsw,
           0 AS shrinkagefactor, 0 AS maxshipqty, ' ' AS abbr, a.sourcing,
           DATE '1970-01-01' AS disc, 52560000 AS maxleadtime, 0 AS minleadtime, 1 AS priority,
           1 AS enablesw, 100 AS yieldfactor, 0 AS supplyleadtime, 100 AS costpercentage,
           0 AS supplytransfercost, DATE '1970-01-01' AS nonewsupplydate, ' ' AS shipcal,
           NULL AS ff_trigger_control, 0 AS pullforwarddur, 0 AS splitqty, 0 AS loaddur,
           0 AS unloaddur, ' ' AS reviewcal, 1 AS uselookaheadsw, 0 AS convenientshipqty,
           0 AS convenientadjuppct, 0 AS convenientoverridethreshold, 0 AS roundingfactor,
           ' ' AS ordergroup, ' ' AS ordergroupmember, 0 AS lotsizesenabledsw,
           0 AS convenientadjdownpct
    FROM (${added_routes}) a
)
SELECT r.* REPLACE (if(w.loaded_at IS NULL, r.minleadtime, w.minleadtime) AS minleadtime)
FROM routes r
LEFT JOIN (${winning_reports}) w ON w.item = r.item AND w.dest = r.dest AND w.source = r.source
