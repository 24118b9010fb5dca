-- Reports under a known limit, and those above it, per fleet and vehicle class.
SELECT fleet_id, coalesce(nullif(lower(trim(vehicle_class, ' ')), ''), 'unknown') AS vehicle_class,
       count(DISTINCT vid) AS n_vehicles, count(speed_limit) AS n_reports,
       count(*) FILTER (speed > speed_limit) AS n_speeding,
       count(DISTINCT vid) FILTER (speed > speed_limit) AS n_speeders,
       n_speeding / nullif(n_reports, 0) AS speeding_share
FROM vehicles LEFT JOIN reports USING (vid) LEFT JOIN road_segments USING (xway, dir, seg)
WHERE fleet_id IS NOT NULL
GROUP BY 1, 2
