-- Reports above the radar's limit.
SELECT * FROM reports WHERE speed > 60
