-- Passages of at least a minute that cover the radar's stretch at more than 60 mph.
WITH flagged AS (
    SELECT *, coalesce("time" - lag("time") OVER w > 120, true) AS opens
    FROM (SELECT DISTINCT * FROM reports WHERE dir = 0 AND seg BETWEEN 10 AND 12)
    WINDOW w AS (PARTITION BY vid, xway ORDER BY "time", seq)
),
passages AS (
    SELECT vid, xway, min("time") AS start_time, max("time") AS end_time,
           last(pos ORDER BY "time", seq)::BIGINT - first(pos ORDER BY "time", seq) AS distance_ft,
           max(speed) AS max_reported
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY vid, xway ORDER BY "time", seq) AS passage
        FROM flagged
    )
    GROUP BY vid, xway, passage
)
SELECT vid, xway, start_time, end_time, distance_ft,
       distance_ft * 15 / (22 * (end_time - start_time)) AS section_speed, max_reported
FROM passages
WHERE end_time - start_time >= 60 AND distance_ft * 15 > 60 * 22 * (end_time - start_time)
