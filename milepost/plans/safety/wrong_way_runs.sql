-- Chains of at least three steps against the reported direction.
WITH flagged AS (
    SELECT *, (lag(xway) OVER w = xway AND lag(dir) OVER w = dir
               AND "time" - lag("time") OVER w <= 60
               AND (dir = 0 AND pos < lag(pos) OVER w OR dir = 1 AND pos > lag(pos) OVER w))
              IS NOT TRUE AS opens
    FROM reports_by_second WINDOW w AS (PARTITION BY vid ORDER BY "time")
)
SELECT vid, min("time") AS start_time, max("time") AS end_time, xway, dir,
       count(*) - 1 AS n_steps, max(pos)::BIGINT - min(pos) AS distance_ft
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vid ORDER BY "time") AS run FROM flagged)
GROUP BY vid, xway, dir, run HAVING count(*) > 3
