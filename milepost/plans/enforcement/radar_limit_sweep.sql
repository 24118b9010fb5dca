-- Reports and vehicles above each candidate limit.
SELECT xway, dir, speed_limit, count(*) FILTER (speed > speed_limit) AS n_reports,
       count(DISTINCT vid) FILTER (speed > speed_limit) AS n_vehicles,
       n_vehicles / count(DISTINCT vid) AS vehicle_share
FROM (SELECT *, unnest(range(50, 101, 5))::INT AS speed_limit FROM reports)
GROUP BY xway, dir, speed_limit
