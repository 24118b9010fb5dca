-- Kept reports that are older than the newest one that the same job had kept before.
SELECT job, seq, "time", vid, xway,
       max("time") OVER (PARTITION BY job ORDER BY seq) AS newest_time,
       floor(newest_time / length) > floor("time" / length) AS dropped
FROM (
    SELECT 'exit' AS job, 3600 AS length, * FROM reports WHERE lane = 4
    UNION SELECT 'radar', 1800, * FROM reports
    WHERE dir = 0 AND seg BETWEEN 10 AND 12 AND speed > 60
    UNION SELECT 'average', 3600, * FROM reports WHERE seg = 10
)
QUALIFY "time" < newest_time
