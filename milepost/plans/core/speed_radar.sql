-- Eastbound reports above 60 mph in segments 10 to 12, listed per expressway and half hour.
SELECT min("time") AS first_time, xway, count(*) AS n_reports,
       '[' || string_agg(vid::VARCHAR, ' - ' ORDER BY "time", seq) || ']' AS vids
FROM line_reports WHERE dir = 0 AND seg BETWEEN 10 AND 12 AND speed > 60
GROUP BY floor("time" / 1800), xway
