-- The distance that reported speeds claim, over the distance covered.
SELECT vid, count(*) AS n_steps, sum(feet)::BIGINT AS measured_ft,
       sum(speed * duration) * 22 / (15 * sum(feet)) AS ratio,
       CASE WHEN sum(speed * duration) * 220 < 9 * 15 * sum(feet) THEN 'low'
            WHEN sum(speed * duration) * 220 > 11 * 15 * sum(feet) THEN 'high'
            ELSE 'ok' END AS verdict
FROM (
    SELECT *, abs(pos::BIGINT - lag(pos) OVER w) AS feet, "time" - lag("time") OVER w AS duration,
           lag(xway) OVER w = xway AND lag(dir) OVER w = dir AS same_carriageway
    FROM reports_by_second WINDOW w AS (PARTITION BY vid ORDER BY "time")
)
WHERE same_carriageway AND duration <= 60 AND lane BETWEEN 1 AND 3 AND feet <= 220 * duration
GROUP BY vid HAVING n_steps >= 10 AND measured_ft > 0
