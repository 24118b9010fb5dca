-- The highest hourly average per expressway and segment.
SELECT window_no, xway, seg, first(vid ORDER BY avg_speed DESC, first_time, vid) AS vid,
       max(avg_speed) AS avg_speed, count(*) AS n_averaged
FROM (
    SELECT floor("time" / 3600)::BIGINT AS window_no, seg, vid, min("time") AS first_time,
           first(xway ORDER BY "time", seq) AS xway, (sum(speed) // count(*))::INT AS avg_speed
    FROM reports GROUP BY window_no, seg, vid
)
GROUP BY window_no, xway, seg
