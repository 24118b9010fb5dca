-- Every travel-lane report counts in the five windows that hold it.
SELECT (floor("time" / 60)::BIGINT - minutes_back) * 60 AS window_start, xway, dir, seg,
       count(*) AS n_reports, (sum(speed) // count(*))::INT AS avg_speed
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM reports WHERE lane BETWEEN 1 AND 3)
GROUP BY ALL
