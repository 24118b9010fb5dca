-- Entries into places, charged a cent per vehicle of the five minutes before if those were slow.
WITH tolls AS (
    SELECT xway, dir, seg, floor("time" / 60)::BIGINT + ahead AS minute, count(DISTINCT vid) AS cents
    FROM reports_by_second, range(1, 6) AS minutes(ahead)
    WHERE lane BETWEEN 1 AND 3
    GROUP BY ALL HAVING sum(speed) < 40 * count(*)
),
entries AS (
    SELECT vid, xway, dir, seg, floor("time" / 60)::BIGINT AS minute
    FROM reports_by_second WINDOW w AS (PARTITION BY vid ORDER BY "time")
    QUALIFY lane <> 4 AND NOT coalesce(
        lag([xway, dir, seg]) OVER w = [xway, dir, seg] AND "time" - lag("time") OVER w <= 120, false
    )
)
SELECT vid, count(*) AS n_entries, count(cents) AS n_charged,
       coalesce(sum(cents), 0)::BIGINT AS total_cents
FROM entries LEFT JOIN tolls USING (xway, dir, seg, minute)
GROUP BY vid
