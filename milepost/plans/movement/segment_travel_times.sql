-- Visits to a segment that lie between visits to its two neighbours on the same track.
WITH flagged AS (
    SELECT *, (lag(xway) OVER w = xway AND lag(dir) OVER w = dir
               AND "time" - lag("time") OVER w <= 60) IS NOT TRUE AS opens_track,
           lag(seg) OVER w IS DISTINCT FROM seg AS moves
    FROM reports_by_second WINDOW w AS (PARTITION BY vid ORDER BY "time")
),
visits AS (
    SELECT vid, track, xway, dir, seg, min("time") AS entered
    FROM (
        SELECT *, sum(opens_track::INT) OVER w AS track, sum(moves::INT) OVER w AS visit
        FROM flagged WINDOW w AS (PARTITION BY vid ORDER BY "time")
    )
    GROUP BY vid, track, visit, xway, dir, seg
),
crossings AS (
    SELECT *, lead(entered) OVER w - entered AS duration
    FROM visits WHERE dir IN (0, 1)
    WINDOW w AS (PARTITION BY vid, track ORDER BY entered)
    QUALIFY lag(seg) OVER w = seg::BIGINT - (1 - 2 * dir)
        AND lead(seg) OVER w = seg::BIGINT + (1 - 2 * dir)
)
SELECT floor(entered / 3600)::BIGINT AS hour_no, xway, dir, seg, count(*) AS n_crossings,
       avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM crossings GROUP BY ALL
