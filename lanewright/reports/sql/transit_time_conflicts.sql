SELECT item, dest, source, count(*) AS reports,
       count(*) FILTER (transittime IS NULL) AS reports_without_time,
       min(transittime) AS quickest, max(transittime) AS slowest
FROM transit_times
WHERE item IS NOT NULL AND dest IS NOT NULL AND source IS NOT NULL
GROUP BY item, dest, source
HAVING count(DISTINCT [transittime]) > 1
