-- Each vehicle's first report of each hour.
SELECT vid, floor("time" / 3600)::BIGINT AS window_no, "time" AS first_time, xway
FROM reports QUALIFY row_number() OVER (PARTITION BY vid, window_no ORDER BY "time", seq) = 1
