-- Reports per expressway, lane and hour.
SELECT xway, lane, floor("time" / 3600)::BIGINT AS window_no, count(*) AS n_reports
FROM reports GROUP BY ALL
