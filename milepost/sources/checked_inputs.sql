-- Inputs that every SQL definition may use.
WITH
-- Archived reports that have all eight fields.
reports AS (
    SELECT * FROM position_reports
    WHERE "time" IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
      AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
-- Of those, the first to arrive for each vehicle and second.
reports_by_second AS (
    SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY vid, "time" ORDER BY seq) = 1
),
-- Every line, with its fields and whether it is valid.
checked_lines AS (
    SELECT *,
           well_formed AND "time" IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL
               AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL
               AND seg IS NOT NULL AND pos IS NOT NULL AS valid
    FROM (
        SELECT seq, source_file, line, f AS fields,
               len(list_filter(f[1:8], lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) = 8
                   AS well_formed,
               TRY_CAST(f[1] AS BIGINT) AS "time", TRY_CAST(f[2] AS INTEGER) AS vid,
               TRY_CAST(f[3] AS INTEGER) AS speed, TRY_CAST(f[4] AS INTEGER) AS xway,
               TRY_CAST(f[5] AS INTEGER) AS lane, TRY_CAST(f[6] AS INTEGER) AS dir,
               TRY_CAST(f[7] AS INTEGER) AS seg, TRY_CAST(f[8] AS INTEGER) AS pos
        FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM report_lines)
    )
),
-- The reports of the valid lines.
line_reports AS (
    SELECT seq, source_file, "time", vid, speed, xway, lane, dir, seg, pos
    FROM checked_lines WHERE valid
)
