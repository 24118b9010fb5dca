-- Reports above the limit on their segment's sign, or else above its posted limit.
WITH signs AS (
    SELECT * FROM limit_changes
    QUALIFY row_number() OVER (PARTITION BY xway, dir, seg, "time" ORDER BY change_id DESC) = 1
)
SELECT DISTINCT r.seq, r."time", r.vid, r.xway, r.dir, r.seg, r.speed,
       coalesce(s.speed_limit, p.speed_limit) AS speed_limit,
       CASE WHEN s.speed_limit IS NOT NULL THEN s.change_id END AS change_id
FROM reports r
ASOF LEFT JOIN signs s
  ON r.xway = s.xway AND r.dir = s.dir AND r.seg = s.seg AND r."time" >= s."time"
LEFT JOIN road_segments p ON r.xway = p.xway AND r.dir = p.dir AND r.seg = p.seg
WHERE r.speed > coalesce(s.speed_limit, p.speed_limit)
