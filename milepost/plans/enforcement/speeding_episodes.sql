-- Unbroken runs of reports above 75 mph.
WITH flagged AS (
    SELECT *, (lag(speed) OVER w > 75 AND lag(xway) OVER w = xway AND lag(dir) OVER w = dir
               AND "time" - lag("time") OVER w <= 60) IS NOT TRUE AS opens
    FROM reports_by_second WINDOW w AS (PARTITION BY vid ORDER BY "time")
)
SELECT vid, min("time") AS start_time, max("time") AS end_time, xway, dir,
       arg_min(seg, "time") AS start_seg, arg_max(seg, "time") AS end_seg,
       count(*) AS n_reports, max(speed) AS max_speed
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vid ORDER BY "time") AS episode FROM flagged)
WHERE speed > 75
GROUP BY vid, xway, dir, episode
