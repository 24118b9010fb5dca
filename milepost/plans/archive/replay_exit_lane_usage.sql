-- Hourly exits in the archive, and those among them that a line can hold.
SELECT floor("time" / 3600)::BIGINT AS hour_no, xway, count(*) AS n_archived,
       count(*) FILTER (TRY_CAST(vid AS INT) = vid AND TRY_CAST(xway AS INT) = xway) AS n_replayed
FROM reports WHERE lane = 4
GROUP BY hour_no, xway
