-- Each vehicle's newest report.
SELECT vid, seq, "time", speed, xway, lane, dir, seg, pos,
       min("time") OVER (PARTITION BY vid) AS first_time
FROM reports
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY "time" DESC, seq DESC) = 1
