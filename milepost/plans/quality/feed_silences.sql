-- Successive moments of one expressway that are more than two minutes apart.
SELECT xway, clock, lag(moment) OVER (PARTITION BY xway, clock ORDER BY moment) AS last_heard,
       moment AS next_heard, moment - last_heard AS gap_seconds
FROM (
    SELECT xway, 'sent' AS clock, "time" AS moment FROM position_reports WHERE "time" IS NOT NULL
    UNION
    SELECT xway, 'received', received FROM position_reports
)
WHERE xway IN (SELECT xway FROM road_segments)
QUALIFY gap_seconds > 120
