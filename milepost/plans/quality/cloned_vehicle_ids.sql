-- Ids with at least three steps that no vehicle could drive.
SELECT vid, count(*) AS n_reports, count(*) FILTER (is_jump) AS n_jumps,
       min("time") FILTER (is_jump) AS first_jump_time, max(feet) FILTER (is_jump) AS max_jump_ft
FROM (
    SELECT vid, "time", abs(pos::BIGINT - lag(pos) OVER w) AS feet,
           feet > 5280 + 220 * ("time"::HUGEINT - lag("time") OVER w) AS is_jump
    FROM (SELECT DISTINCT * FROM reports) WINDOW w AS (PARTITION BY vid ORDER BY "time", seq)
)
GROUP BY vid HAVING n_jumps >= 3
