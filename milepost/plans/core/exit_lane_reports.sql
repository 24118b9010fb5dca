-- Reports from exit lanes.
SELECT * FROM reports WHERE lane = 4
