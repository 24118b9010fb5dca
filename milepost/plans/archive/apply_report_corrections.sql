-- Untouched reports, and those whose latest decision is an upsert.
WITH archive AS (SELECT DISTINCT * FROM position_reports),
decisions AS (
    SELECT * FROM report_corrections WHERE kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY issued DESC, correction_id DESC) = 1
)
SELECT *, NULL::BIGINT AS correction_id FROM archive ANTI JOIN decisions USING (seq)
UNION ALL
SELECT seq, d."time", d.vid, d.speed, d.xway, d.lane, d.dir, d.seg, d.pos, received, correction_id
FROM decisions d LEFT JOIN archive USING (seq) WHERE kind = 'upsert'
