-- Exit-lane counts of the hours that a later exit has closed.
SELECT min("time") AS first_time, xway, lane, count(*) AS n_reports
FROM (
    SELECT *, floor("time" / 3600) AS hour_no FROM reports WHERE lane = 4
    QUALIFY hour_no < max(hour_no) OVER ()
)
GROUP BY hour_no, xway, lane
