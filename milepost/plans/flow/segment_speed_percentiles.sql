-- Percentile speeds per segment, by position among its sorted travel-lane speeds.
SELECT xway, dir, seg, count(*) AS n_reports,
       list(speed ORDER BY speed)[(15 * count(*) + 99) // 100] AS p15,
       list(speed ORDER BY speed)[(50 * count(*) + 99) // 100] AS p50,
       list(speed ORDER BY speed)[(85 * count(*) + 99) // 100] AS p85,
       speed_limit, sum((speed > speed_limit)::INT)::BIGINT AS n_above
FROM reports LEFT JOIN road_segments USING (xway, dir, seg)
WHERE lane BETWEEN 1 AND 3
GROUP BY xway, dir, seg, speed_limit
