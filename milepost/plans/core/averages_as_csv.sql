-- All hourly averages in segment 10, and once more the highest per expressway.
WITH averages AS (
    SELECT floor("time" / 3600) AS hour_no, vid, min("time") AS first_time,
           first(xway ORDER BY "time", seq) AS xway, (sum(speed) // count(*))::INT AS avg_speed
    FROM reports WHERE seg = 10 GROUP BY hour_no, vid
)
SELECT 'averages' AS output, vid, xway, avg_speed FROM averages
UNION ALL
SELECT 'fastest', vid, xway, avg_speed FROM averages
QUALIFY row_number() OVER (PARTITION BY hour_no, xway ORDER BY avg_speed DESC, first_time, vid) = 1
