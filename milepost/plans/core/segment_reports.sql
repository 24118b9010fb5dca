-- Reports from segment 10.
SELECT * FROM reports WHERE seg = 10
