-- The rows of the exit forecast, without the prediction.
WITH usage AS (
    SELECT xway, floor("time" / 900)::BIGINT AS slot, count(*) AS n
    FROM reports WHERE lane = 4 GROUP BY ALL
)
SELECT a.xway, a.slot + 1 AS slot, a.n AS previous, coalesce(b.n, 0) AS actual
FROM usage a LEFT JOIN usage b ON a.xway = b.xway AND b.slot = a.slot + 1
WHERE a.slot + 1 BETWEEN 16 AND (SELECT max(slot) FROM usage)
