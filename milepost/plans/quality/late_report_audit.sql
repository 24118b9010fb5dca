-- A report is late if the newest time before it has passed its window's end by the allowance.
WITH kept AS (
    SELECT 'exit' AS job, 3600 AS size, seq, "time" FROM reports WHERE lane = 4
    UNION ALL
    SELECT 'radar', 1800, seq, "time" FROM reports
    WHERE dir = 0 AND seg BETWEEN 10 AND 12 AND speed > 60
    UNION ALL
    SELECT 'average', 3600, seq, "time" FROM reports WHERE seg = 10
),
seen AS (
    SELECT *, floor("time" / size)::BIGINT * size AS window_start,
           max("time") OVER (PARTITION BY job ORDER BY seq) AS newest
    FROM kept
)
SELECT job, allowance, window_start, count(*) AS n_reports,
       count(*) FILTER (newest >= window_start + size + allowance) AS n_late
FROM (SELECT *, unnest([0, 60, 900, 3600]) AS allowance FROM seen)
GROUP BY job, allowance, window_start
