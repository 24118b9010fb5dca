-- A session starts after a gap of more than two minutes.
WITH flagged AS (
    SELECT *, coalesce("time" - lag("time") OVER w > 120, true) AS opens
    FROM reports WINDOW w AS (PARTITION BY vid ORDER BY "time")
)
SELECT vid, min("time") AS start_time, max("time") AS end_time, count(*) AS n_reports,
       (sum(speed) // count(*))::INT AS avg_speed, max(speed) AS max_speed,
       bool_or(lane = 4) AS used_exit
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY vid ORDER BY "time") AS spell FROM flagged)
GROUP BY vid, spell
