-- Eastbound reports.
SELECT * FROM reports WHERE dir = 0
