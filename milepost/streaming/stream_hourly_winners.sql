-- The highest hourly average in segment 10 per expressway.
SELECT window_no, xway, vid, avg_speed
FROM (
    SELECT floor("time" / 3600)::BIGINT AS window_no, vid, min("time") AS first_time,
           first(xway ORDER BY "time", seq) AS xway, (sum(speed) // count(*))::INT AS avg_speed
    FROM reports WHERE seg = 10 GROUP BY window_no, vid
)
WINDOW w AS (PARTITION BY window_no, xway ORDER BY avg_speed DESC, first_time, vid)
QUALIFY row_number() OVER w = 1
