-- Hourly exit-lane counts that differ once the latest decisions are applied.
WITH archive AS (SELECT DISTINCT * FROM position_reports),
decisions AS (
    SELECT * FROM report_corrections WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY issued DESC, correction_id DESC) = 1
),
sides AS (
    SELECT true AS was, seq NOT IN (SELECT seq FROM decisions) AS stays,
           "time", vid, speed, xway, lane, dir, seg, pos
    FROM archive
    UNION ALL
    SELECT false, true, "time", vid, speed, xway, lane, dir, seg, pos
    FROM decisions WHERE kind = 'upsert'
)
SELECT floor("time" / 3600)::BIGINT AS hour_no, xway,
       count(*) FILTER (was) AS old_reports, count(*) FILTER (stays) AS new_reports,
       min("time") FILTER (was) AS old_first_time, min("time") FILTER (stays) AS new_first_time
FROM sides WHERE lane = 4 AND COLUMNS(*) IS NOT NULL
GROUP BY hour_no, xway
HAVING old_reports <> new_reports OR old_first_time IS DISTINCT FROM new_first_time
