-- Exit-lane reports with the latest radar hit of the quarter hour before.
SELECT e.seq, e.vid, e.xway, e."time" AS exit_time, e.seg AS exit_seg, h."time" AS hit_time,
       h.speed AS hit_speed
FROM reports e JOIN reports h
  ON h.vid = e.vid AND h.xway = e.xway AND e."time" - h."time" BETWEEN 1 AND 900
WHERE e.lane = 4 AND h.dir = 0 AND h.seg BETWEEN 10 AND 12 AND h.speed > 60
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY h."time" DESC, h.seq DESC) = 1
