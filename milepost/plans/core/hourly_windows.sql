-- Reports per expressway and hour.
SELECT floor("time" / 3600)::BIGINT * 3600 AS window_start, window_start + 3600 AS window_end,
       xway, count(*) AS n_reports
FROM reports GROUP BY window_start, xway
