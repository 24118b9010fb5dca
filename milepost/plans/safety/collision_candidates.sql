-- Overlapping stops of two vehicles at one spot.
WITH flagged AS (
    SELECT *, coalesce("time" - lag("time") OVER w > 60, true) AS opens
    FROM (SELECT DISTINCT vid, xway, dir, lane, pos, "time" FROM reports WHERE lane BETWEEN 1 AND 3)
    WINDOW w AS (PARTITION BY vid, xway, dir, lane, pos ORDER BY "time")
),
stays AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vid, xway, dir, lane, pos ORDER BY "time") AS stay
    FROM flagged
),
stops AS (
    SELECT vid, xway, dir, lane, pos, min("time") AS since, max("time") AS until
    FROM stays GROUP BY vid, xway, dir, lane, pos, stay HAVING count(*) >= 4
)
SELECT xway, dir, lane, pos, a.vid AS vid_a, b.vid AS vid_b,
       greatest(a.since, b.since) AS start_time, least(a.until, b.until) AS end_time
FROM stops a JOIN stops b USING (xway, dir, lane, pos)
WHERE a.vid < b.vid AND a.since <= b.until AND b.since <= a.until
