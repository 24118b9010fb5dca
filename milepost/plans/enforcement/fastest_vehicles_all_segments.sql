-- The three highest hourly averages per hour, segment and expressway.
SELECT hour_no, seg, xway, row_number() OVER w::INT AS place, vid, avg_speed, n_reports
FROM (
    SELECT floor("time" / 3600)::BIGINT AS hour_no, seg, vid, min("time") AS first_time,
           first(xway ORDER BY "time", seq) AS xway, count(*) AS n_reports,
           (sum(speed) // count(*))::INT AS avg_speed
    FROM reports GROUP BY hour_no, seg, vid
)
WINDOW w AS (PARTITION BY hour_no, seg, xway ORDER BY avg_speed DESC, first_time, vid)
QUALIFY place <= 3
