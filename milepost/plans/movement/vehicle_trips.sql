-- A trip starts after a gap of over two minutes, and after the vehicle has used an exit lane.
WITH flagged AS (
    SELECT *, ("time" - lag("time") OVER w > 120 OR (lag(lane) OVER w = 4 AND lane <> 4))
              IS NOT FALSE AS opens
    FROM (SELECT DISTINCT * FROM reports) WINDOW w AS (PARTITION BY vid ORDER BY "time", seq)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER w::BIGINT AS trip_no, row_number() OVER w AS n
    FROM flagged WINDOW w AS (PARTITION BY vid ORDER BY "time", seq)
)
SELECT vid, trip_no, min("time") AS start_time, max("time") AS end_time,
       arg_min(xway, n) AS from_xway, arg_min(seg, n) AS from_seg,
       arg_max(xway, n) AS to_xway, arg_max(seg, n) AS to_seg, count(*) AS n_reports,
       (sum(speed) // count(*))::INT AS avg_speed,
       arg_min(lane, n) = 0 AND arg_max(lane, n) = 4 AS complete
FROM numbered GROUP BY vid, trip_no
