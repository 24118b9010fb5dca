-- The highest hourly average in segment 10 per expressway and hour.
SELECT vid, xway, avg_speed
FROM (
    SELECT floor("time" / 3600) AS hour_no, vid, min("time") AS first_time,
           first(xway ORDER BY "time", seq) AS xway, (sum(speed) // count(*))::INT AS avg_speed
    FROM line_reports WHERE seg = 10 GROUP BY hour_no, vid
)
QUALIFY row_number() OVER (PARTITION BY hour_no, xway ORDER BY avg_speed DESC, first_time, vid) = 1
