-- Distinct vehicles per exit and hour.
WITH exits AS (
    SELECT floor("time" / 3600)::BIGINT AS hour_no, xway, dir, seg,
           count(DISTINCT vid) AS n_vehicles, count(*) AS n_reports
    FROM reports WHERE lane = 4 GROUP BY ALL
)
SELECT e.*, coalesce(p.n_vehicles, 0) AS n_previous,
       rank() OVER (PARTITION BY e.xway, e.hour_no ORDER BY e.n_vehicles DESC)::INT AS busy_rank
FROM exits e LEFT JOIN exits p
  ON p.hour_no = e.hour_no - 1 AND p.xway = e.xway AND p.dir = e.dir AND p.seg = e.seg
