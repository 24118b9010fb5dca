-- The archive, and the first line of each report that it lacks.
SELECT DISTINCT 'archive' AS origin, * EXCLUDE (received) FROM position_reports
UNION ALL
SELECT 'lines', min(seq), "time", vid, speed, xway, lane, dir, seg, pos
FROM line_reports ANTI JOIN reports USING ("time", vid, speed, xway, lane, dir, seg, pos)
GROUP BY "time", vid, speed, xway, lane, dir, seg, pos
