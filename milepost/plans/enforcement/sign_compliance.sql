-- Travel-lane speeds under each limit that a sign has shown.
WITH signs AS (
    SELECT * FROM limit_changes
    QUALIFY row_number() OVER (PARTITION BY xway, dir, seg, "time" ORDER BY change_id DESC) = 1
)
SELECT change_id, s.xway, s.dir, s.seg, s."time" AS shown_at, speed_limit, count(*) AS n_reports,
       avg(speed) AS mean_speed, avg((speed > speed_limit)::INT) AS speeding_share
FROM reports r
ASOF JOIN signs s ON r.xway = s.xway AND r.dir = s.dir AND r.seg = s.seg AND r."time" >= s."time"
WHERE lane BETWEEN 1 AND 3 AND speed_limit IS NOT NULL
GROUP BY ALL
