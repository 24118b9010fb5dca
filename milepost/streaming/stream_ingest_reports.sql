-- Loaded and rejected lines per file.
SELECT source_file, count(*) FILTER (valid) AS n_loaded, count(*) FILTER (NOT valid) AS n_rejected,
       min("time") FILTER (valid) AS min_time, max("time") FILTER (valid) AS max_time,
       sum(speed) FILTER (valid)::BIGINT AS speed_sum
FROM checked_lines GROUP BY source_file
