-- Four or more distinct times at one spot, each within a minute of the last.
WITH flagged AS (
    SELECT *, coalesce("time" - lag("time") OVER w > 60, true) AS opens
    FROM (SELECT DISTINCT vid, xway, dir, lane, pos, "time" FROM reports WHERE lane BETWEEN 1 AND 3)
    WINDOW w AS (PARTITION BY vid, xway, dir, lane, pos ORDER BY "time")
),
stays AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vid, xway, dir, lane, pos ORDER BY "time") AS stay
    FROM flagged
)
SELECT vid, xway, dir, lane, pos, min("time") AS start_time,
       list("time" ORDER BY "time")[4] AS alert_time, max("time") AS end_time, count(*) AS n_times
FROM stays GROUP BY vid, xway, dir, lane, pos, stay HAVING count(*) >= 4
