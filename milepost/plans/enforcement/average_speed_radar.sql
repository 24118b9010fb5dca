-- Vehicles whose mean speed on the radar's stretch is above 60 mph.
SELECT window_start, xway, count(*) FILTER (speeding) AS n_vehicles, count(*) AS n_seen,
       '[' || string_agg(vid::VARCHAR, ' - ' ORDER BY vid) FILTER (speeding) || ']' AS vids
FROM (
    SELECT floor("time" / 1800)::BIGINT * 1800 AS window_start, xway, vid,
           sum(speed) > 60 * count(*) AS speeding
    FROM reports WHERE dir = 0 AND seg BETWEEN 10 AND 12 GROUP BY ALL
)
GROUP BY window_start, xway HAVING bool_or(speeding)
