-- Vehicles above a posted limit in at least three half hours.
SELECT o.*, v.vid IS NOT NULL AS registered, plate
FROM (
    SELECT vid, count(DISTINCT floor("time" / 1800)) AS n_windows, count(*) AS n_offences,
           max(speed::BIGINT - speed_limit) AS max_excess,
           first("time" ORDER BY speed::BIGINT - speed_limit DESC, "time") AS worst_time
    FROM reports JOIN road_segments USING (xway, dir, seg) WHERE speed > speed_limit
    GROUP BY vid HAVING n_windows >= 3
) o LEFT JOIN vehicles v ON o.vid = v.vid
