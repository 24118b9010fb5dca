-- Travel-lane speeds at and up to two segments upstream of each incident.
SELECT incident_id, count(*) FILTER (is_before) AS n_before,
       count(*) FILTER (is_during) AS n_during, avg(speed) FILTER (is_before) AS speed_before,
       avg(speed) FILTER (is_during) AS speed_during
FROM (
    SELECT incident_id, speed, "time" >= start_time - 900 AND "time" < start_time AS is_before,
           "time" >= start_time AND (end_time IS NULL OR "time" < end_time) AS is_during
    FROM incidents i LEFT JOIN reports r
      ON r.xway = i.xway AND r.dir = i.dir AND r.lane BETWEEN 1 AND 3
     AND (r.seg::BIGINT - i.seg) * if(i.dir = 0, -1, 1) BETWEEN 0 AND 2
)
GROUP BY incident_id
