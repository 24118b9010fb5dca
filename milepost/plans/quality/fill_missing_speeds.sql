-- Missing speeds, interpolated between the vehicle's nearest speeds within two minutes.
WITH used AS (
    SELECT DISTINCT seq, vid, "time", speed FROM position_reports
    WHERE vid IS NOT NULL AND "time" IS NOT NULL
),
anchors AS (
    SELECT vid, "time" AS t, arg_min(speed, seq)::DOUBLE AS v
    FROM used WHERE speed IS NOT NULL GROUP BY vid, "time"
),
found AS (
    SELECT g.seq, g.vid, g."time", if(g."time" - b.t <= 120, b, NULL) AS b,
           if(a.t - g."time" <= 120, a, NULL) AS a
    FROM (SELECT * FROM used WHERE speed IS NULL) g
    ASOF LEFT JOIN anchors b ON b.vid = g.vid AND g."time" >= b.t
    ASOF LEFT JOIN anchors a ON a.vid = g.vid AND g."time" <= a.t
)
SELECT seq, vid, "time", list_unique([b.t, a.t])::INT AS n_anchors,
       CASE WHEN b.t < a.t THEN b.v + (a.v - b.v) * ("time" - b.t) / (a.t - b.t)
            ELSE coalesce(b.v, a.v) END AS filled_speed
FROM found
