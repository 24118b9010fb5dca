-- A file is loaded only if all its lines are valid.
SELECT source_file, count(*) AS n_lines, count(*) FILTER (NOT valid) AS n_invalid,
       min(line_no) FILTER (NOT valid) AS first_bad_line, bool_and(valid) AS accepted,
       CASE WHEN bool_and(valid) THEN count(*) ELSE 0 END AS n_loaded
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY seq) AS line_no
    FROM checked_lines
)
GROUP BY source_file
