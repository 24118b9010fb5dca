-- Hourly vehicle averages computed from all reports at once.
SELECT floor("time" / 3600)::BIGINT AS hour_no, seg, vid,
       first(xway ORDER BY "time", seq) AS xway, count(*) AS n_reports,
       (sum(speed) // count(*))::INT AS avg_speed, max(floor(received / 3600))::BIGINT AS last_load
FROM reports GROUP BY hour_no, seg, vid
