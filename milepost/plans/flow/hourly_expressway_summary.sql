-- Exits, radar hits and the fastest vehicle in segment 10, per hour and expressway.
WITH counts AS (
    SELECT floor("time" / 3600)::BIGINT AS hour_no, xway, count(*) AS n_reports,
           count(*) FILTER (lane = 4) AS n_exit,
           count(*) FILTER (dir = 0 AND seg BETWEEN 10 AND 12 AND speed > 60) AS n_radar
    FROM reports GROUP BY ALL
),
averages AS (
    SELECT floor("time" / 3600)::BIGINT AS hour_no, vid, min("time") AS first_time,
           first(xway ORDER BY "time", seq) AS xway, (sum(speed) // count(*))::INT AS avg_speed
    FROM reports WHERE seg = 10 GROUP BY hour_no, vid
)
SELECT counts.*, count(vid) AS n_averaged,
       first(vid ORDER BY avg_speed DESC, first_time, vid) AS fastest_vid,
       max(avg_speed) AS fastest_speed
FROM counts LEFT JOIN averages USING (hour_no, xway)
GROUP BY ALL
