-- Exit-lane reports that arrive before any of a later hour.
SELECT min("time") AS first_time, xway, lane, count(*) AS n_reports
FROM (
    SELECT *, floor("time" / 3600) AS hour_no FROM reports WHERE lane = 4
    QUALIFY hour_no = max(hour_no) OVER (ORDER BY seq)
)
GROUP BY hour_no, xway, lane
