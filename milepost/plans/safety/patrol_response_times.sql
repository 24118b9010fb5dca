-- The quickest depot for each segment, by relaxing the links until nothing improves.
WITH RECURSIVE speeds AS (
    SELECT segment_id, greatest(coalesce(sum(speed) // nullif(count(speed), 0), 60), 5) AS speed
    FROM road_segments
    LEFT JOIN (SELECT * FROM reports WHERE lane BETWEEN 1 AND 3) USING (xway, dir, seg)
    GROUP BY segment_id
),
links AS MATERIALIZED (
    SELECT from_segment, to_segment,
           ((length_ft::BIGINT * 15 + 22 * speed - 1) // (22 * speed))::BIGINT AS duration
    FROM road_links JOIN speeds ON segment_id = from_segment
    WHERE length_ft > 0 AND to_segment IN (SELECT segment_id FROM road_segments)
),
best(segment_id, travel_seconds, depot_segment) USING KEY (segment_id) AS (
    SELECT segment_id, 0::BIGINT, segment_id FROM road_segments WHERE has_depot
    UNION ALL
    SELECT to_segment, min(b.travel_seconds + duration),
           first(b.depot_segment ORDER BY b.travel_seconds + duration, b.depot_segment)
    FROM best b JOIN links ON b.segment_id = from_segment
    LEFT JOIN recurring.best known ON known.segment_id = to_segment
    WHERE known.segment_id IS NULL
       OR [b.travel_seconds + duration, b.depot_segment]
          < [known.travel_seconds, known.depot_segment]
    GROUP BY to_segment
)
SELECT segment_id, travel_seconds, depot_segment
FROM road_segments LEFT JOIN best USING (segment_id)
