-- Traffic at four levels of place, by hour and over all hours.
SELECT CASE grouping(xway, dir, seg) WHEN 0 THEN 'segment' WHEN 1 THEN 'direction'
                                     WHEN 3 THEN 'expressway' ELSE 'network' END AS level,
       hour_no, xway, dir, seg, count(*) AS n_reports, count(*) FILTER (lane = 4) AS n_exit,
       count(*) FILTER (speed > 60) AS n_fast, (sum(speed) // count(*))::INT AS avg_speed,
       count(DISTINCT vid) AS n_vehicles
FROM (SELECT *, floor("time" / 3600)::BIGINT AS hour_no FROM reports)
GROUP BY ROLLUP (hour_no), ROLLUP (xway, dir, seg)
HAVING count(*) > 0
