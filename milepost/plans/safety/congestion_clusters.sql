-- Connected sets of slow cells. Each cell takes the lowest number that reaches it.
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT row_number() OVER () AS cell, *
    FROM (
        SELECT xway, dir, seg, floor("time" / 300)::BIGINT AS slot, count(*) AS n
        FROM reports WHERE lane BETWEEN 1 AND 3 GROUP BY ALL HAVING sum(speed) < 40 * count(*)
    )
),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour
    FROM cells a JOIN cells b USING (xway, dir)
    WHERE abs(a.seg::BIGINT - b.seg) + abs(a.slot - b.slot) = 1
),
reached(cell, source) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT neighbour, source FROM reached JOIN touching USING (cell) WHERE source < neighbour
)
SELECT xway, dir, min(slot) AS first_slot, first(seg ORDER BY slot, seg) AS first_seg,
       max(slot) AS last_slot, min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS n_cells,
       sum(n)::BIGINT AS n_reports
FROM cells JOIN (SELECT cell, min(source) AS jam FROM reached GROUP BY cell) USING (cell)
GROUP BY xway, dir, jam
