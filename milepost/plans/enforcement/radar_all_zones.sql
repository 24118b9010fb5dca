-- Hit lists of every zone with usable settings.
SELECT zone_id, r.xway, floor("time" / window_seconds)::BIGINT * window_seconds AS window_start,
       min("time") AS first_time, count(*) AS n_reports,
       '[' || string_agg(vid::VARCHAR, ' - ' ORDER BY "time", seq) || ']' AS vids
FROM reports r JOIN radar_zones z
  ON r.dir = z.dir AND (z.xway IS NULL OR z.xway = r.xway)
 AND seg BETWEEN start_segment AND end_segment AND speed > speed_limit
WHERE window_seconds > 0
GROUP BY zone_id, r.xway, window_start
