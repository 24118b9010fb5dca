-- The eight fields of every complete report.
SELECT * EXCLUDE (seq, received) FROM reports
