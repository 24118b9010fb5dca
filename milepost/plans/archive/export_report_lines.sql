-- Every complete report as a line of text.
SELECT floor("time" / 3600)::BIGINT AS hour_no,
       concat_ws(',', "time", vid, speed, xway, lane, dir, seg, pos) AS line
FROM reports
