-- The cells to be scored, and whether the log has a real incident in each.
SELECT xway, dir, seg, slot, EXISTS (
    SELECT 1 FROM incidents i
    WHERE i.xway = c.xway AND i.dir = c.dir AND i.seg = c.seg
      AND start_time <= slot * 300 + 150 AND (end_time > slot * 300 + 150) IS NOT FALSE
      AND lower(trim(kind, ' ')) IS DISTINCT FROM 'false_alarm'
) AS has_incident
FROM (
    SELECT DISTINCT xway, dir, seg, floor("time" / 300)::BIGINT AS slot
    FROM reports WHERE lane BETWEEN 1 AND 3
) c
WHERE slot >= 48
