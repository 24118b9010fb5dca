-- The vehicles to be scored, with their registry label and its use.
SELECT DISTINCT vid,
       CASE WHEN lower(trim(vehicle_class, ' ')) IN ('truck', 'bus') THEN true
            WHEN lower(trim(vehicle_class, ' ')) IN ('car', 'van', 'motorcycle') THEN false
       END AS heavy,
       if(heavy IS NULL, 'unlabelled', if(vid % 5 = 0, 'test', 'train')) AS split
FROM reports LEFT JOIN vehicles USING (vid)
WHERE lane BETWEEN 1 AND 3
