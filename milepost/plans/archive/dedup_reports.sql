-- The first delivery of each distinct report.
SELECT min(seq) AS seq, "time", vid, speed, xway, lane, dir, seg, pos,
       arg_min(received, seq) AS received, count(*) AS n_copies
FROM position_reports GROUP BY "time", vid, speed, xway, lane, dir, seg, pos
