-- Vehicles in segment 10 and their reports, by hour and first expressway.
SELECT window_no, xway, count(*) AS n_vehicles, sum(n)::BIGINT AS n_reports
FROM (
    SELECT floor("time" / 3600)::BIGINT AS window_no, first(xway ORDER BY "time", seq) AS xway,
           count(*) AS n
    FROM reports WHERE seg = 10 GROUP BY window_no, vid
)
GROUP BY window_no, xway
