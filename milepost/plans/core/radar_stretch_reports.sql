-- Reports from the radar's segments.
SELECT * FROM reports WHERE seg BETWEEN 10 AND 12
