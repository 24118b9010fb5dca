-- Reports that were due every 30 seconds, within a drive or during an outage, and did not come.
WITH steps AS (
    SELECT xway, "time", lane, "time" - lag("time") OVER w AS duration,
           abs(pos::BIGINT - lag(pos) OVER w) AS feet,
           coalesce(lag(xway) OVER w = xway AND lag(dir) OVER w = dir
               AND lag(lane) OVER w <> 4 AND lane <> 0
               AND duration BETWEEN 15 AND 600 + feet / 4 AND feet <= 220 * duration, false)
               AS continues
    FROM reports_by_second WINDOW w AS (PARTITION BY vid ORDER BY "time")
),
silences AS (
    SELECT xway, "time" AS ended, "time" - lag("time") OVER (PARTITION BY xway ORDER BY "time") AS n
    FROM (SELECT DISTINCT xway, "time" FROM reports) QUALIFY n > 60
),
outages AS (
    SELECT xway, ended, n FROM silences JOIN reports USING (xway)
    WHERE "time" BETWEEN ended - n - 29 AND ended - n AND lane <> 4
    GROUP BY xway, ended, n HAVING count(DISTINCT vid) >= 3
),
holes AS (
    SELECT xway, "time", duration FROM steps WHERE continues
    UNION ALL
    SELECT xway, "time", n FROM steps JOIN outages USING (xway)
    WHERE "time" BETWEEN ended AND ended + 29 AND NOT continues AND lane <> 0
)
SELECT floor(("time" - 30 * back) / 3600)::BIGINT AS hour_no, xway,
       count(*) FILTER (back = 0) AS n_received, count(*) FILTER (back > 0) AS n_lost,
       n_lost / (n_lost + n_received) AS loss_share
FROM (SELECT *, unnest(range((duration + 15) // 30)) AS back FROM holes)
GROUP BY hour_no, xway
