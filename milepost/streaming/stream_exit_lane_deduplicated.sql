-- Distinct exit-lane reports per hour and expressway.
SELECT floor("time" / 3600)::BIGINT AS hour_no, xway, min("time") AS first_time,
       count(*) AS n_reports
FROM (SELECT DISTINCT * EXCLUDE (seq, received) FROM reports WHERE lane = 4)
GROUP BY hour_no, xway
