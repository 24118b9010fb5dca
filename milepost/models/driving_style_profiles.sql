-- The vehicles to be clustered, with the three measures of their driving.
SELECT vid, avg(speed) AS mean_speed, stddev_pop(speed) AS speed_spread, avg(lane) AS mean_lane
FROM reports WHERE lane BETWEEN 1 AND 3
GROUP BY vid HAVING count(*) >= 10
