-- Each vehicle's truncated hourly average in segment 10, credited to its first expressway.
SELECT vid, first(xway ORDER BY "time", seq) AS xway, (sum(speed) // count(*))::INT AS avg_speed
FROM line_reports WHERE seg = 10
GROUP BY floor("time" / 3600), vid
