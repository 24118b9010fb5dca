-- The least-squares line of speed over density for each carriageway.
SELECT xway, dir, count(*) AS n_cells, regr_intercept(mean_speed, density) AS free_speed,
       regr_slope(mean_speed, density) AS slope
FROM (
    SELECT xway, dir, avg(speed) AS mean_speed, count(*) / 10 AS density
    FROM reports WHERE lane BETWEEN 1 AND 3 GROUP BY xway, dir, seg, floor("time" / 300)
)
GROUP BY xway, dir HAVING count(DISTINCT density) > 1
