-- Entries that are directly followed by an exit within two hours.
SELECT from_xway, from_seg, xway AS to_xway, seg AS to_seg, count(*) AS n_journeys,
       avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM (
    SELECT *, lag(lane) OVER w AS from_lane, lag(xway) OVER w AS from_xway,
           lag(seg) OVER w AS from_seg, "time" - lag("time") OVER w AS duration
    FROM reports WHERE lane IN (0, 4) WINDOW w AS (PARTITION BY vid ORDER BY "time", seq)
)
WHERE from_lane = 0 AND lane = 4 AND duration <= 7200
GROUP BY ALL
