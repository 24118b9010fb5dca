-- Each vehicle's truncated hourly average.
SELECT vid, floor("time" / 3600)::BIGINT AS window_no, (sum(speed) // count(*))::INT AS avg_speed
FROM reports GROUP BY ALL
