-- Exit-lane counts of all hours. Only the end of the input closes the newest.
SELECT min("time") AS first_time, xway, lane, count(*) AS n_reports,
       hour_no = max(hour_no) OVER () AS flushed
FROM (SELECT *, floor("time" / 3600) AS hour_no FROM reports WHERE lane = 4)
GROUP BY hour_no, xway, lane
