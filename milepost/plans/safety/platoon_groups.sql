-- Vehicles connected by having driven within 150 feet of each other at five or more times.
WITH RECURSIVE moving AS (SELECT * FROM reports WHERE lane BETWEEN 1 AND 3 AND speed >= 40),
links AS MATERIALIZED (
    SELECT a.vid, b.vid AS partner
    FROM moving a JOIN moving b USING ("time", xway, dir, lane)
    WHERE a.vid <> b.vid AND abs(a.pos::BIGINT - b.pos) <= 150
    GROUP BY a.vid, b.vid HAVING count(DISTINCT "time") >= 5
),
reached(vid, source) AS (
    SELECT vid, vid FROM links
    UNION
    SELECT partner, source FROM reached JOIN links USING (vid)
)
SELECT vid, min(source) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.vid = reached.vid) AS n_links
FROM reached GROUP BY vid
