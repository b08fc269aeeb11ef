SELECT res, bool_or(target = 'res') AS res_added, bool_or(target = 'cost') AS cost_added,
       max(value) AS tier_value, bool_or(target = 'rescost') AS rescost_added
FROM (${added_lane_records})
GROUP BY res
