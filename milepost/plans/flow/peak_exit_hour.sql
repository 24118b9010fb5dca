-- The busiest sixty minutes and the busiest clock hour of each exit.
SELECT xway, dir, seg, first("time" ORDER BY ahead DESC, "time") AS peak_start,
       max(ahead) AS peak_reports, max(in_hour) AS clock_peak, count(*) AS n_reports
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY xway, dir, seg ORDER BY "time"
                          RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS ahead,
           count(*) OVER (PARTITION BY xway, dir, seg, floor("time" / 3600)) AS in_hour
    FROM reports WHERE lane = 4
)
GROUP BY xway, dir, seg
