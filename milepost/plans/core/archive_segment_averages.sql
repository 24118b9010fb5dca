-- Hourly averages in segment 10, without their hour.
SELECT vid, first(xway ORDER BY "time", seq) AS xway, (sum(speed) // count(*))::INT AS avg_speed
FROM reports WHERE seg = 10 GROUP BY floor("time" / 3600), vid
