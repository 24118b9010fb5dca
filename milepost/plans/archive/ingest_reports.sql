-- Every valid line as a typed report.
SELECT * EXCLUDE (source_file), floor("time" / 3600)::BIGINT AS hour_no FROM line_reports
