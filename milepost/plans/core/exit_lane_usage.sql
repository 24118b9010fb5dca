-- Exit-lane reports per expressway and hour.
SELECT min("time") AS first_time, xway, lane, count(*) AS n_reports
FROM line_reports WHERE lane = 4
GROUP BY floor("time" / 3600), xway, lane
