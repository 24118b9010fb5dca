-- Reports per expressway and half hour.
SELECT floor("time" / 1800)::BIGINT * 1800 AS window_start, window_start + 1800 AS window_end,
       xway, count(*) AS n_reports
FROM reports GROUP BY window_start, xway
