-- Each vehicle's first offence, then the first that is ten minutes or more after its last alert.
WITH RECURSIVE offences AS MATERIALIZED (
    SELECT seq, "time", vid, xway, dir, seg, speed, speed_limit
    FROM reports JOIN road_segments USING (xway, dir, seg) WHERE speed > speed_limit
    QUALIFY row_number() OVER (PARTITION BY vid, "time" ORDER BY seq) = 1
),
alerts(vid, "time") AS (
    SELECT vid, min("time") FROM offences GROUP BY vid
    UNION ALL
    SELECT o.vid, min(o."time")
    FROM alerts a JOIN offences o ON o.vid = a.vid AND o."time" >= a."time" + 600
    GROUP BY o.vid
)
SELECT * FROM offences SEMI JOIN alerts USING (vid, "time")
