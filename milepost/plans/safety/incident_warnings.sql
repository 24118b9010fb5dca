-- Each vehicle's first report within four miles upstream of an ongoing, real incident.
SELECT incident_id, vid, "time",
       ((i.seg::BIGINT - r.seg) * if(i.dir = 0, 1, -1))::INT AS miles_to_go, speed
FROM reports r JOIN incidents i
  ON r.xway = i.xway AND r.dir = i.dir
 AND (i.seg::BIGINT - r.seg) * if(i.dir = 0, 1, -1) BETWEEN 0 AND 4
WHERE lane <> 4 AND "time" >= start_time AND (end_time IS NULL OR "time" < end_time)
  AND lower(trim(kind, ' ')) IS DISTINCT FROM 'false_alarm'
QUALIFY row_number() OVER (PARTITION BY incident_id, vid ORDER BY "time", seq) = 1
