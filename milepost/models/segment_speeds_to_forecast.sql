-- The rows of the speed forecast, without the prediction.
WITH cells AS (
    SELECT xway, dir, seg, floor("time" / 300)::BIGINT AS slot, avg(speed) AS speed
    FROM reports WHERE lane BETWEEN 1 AND 3 GROUP BY ALL
)
SELECT xway, dir, seg, b.slot, a.speed AS previous, b.speed AS actual
FROM cells a JOIN cells b USING (xway, dir, seg)
WHERE b.slot = a.slot + 1 AND b.slot >= 48
