WITH {{lake_readings}}
SELECT l.road_id, l.road_type, count(*) AS readings,
       count(*) FILTER (WHERE l.average_speed > c.max_speed) AS over_limit,
       count(*) FILTER (WHERE l.average_speed > c.max_speed) / count(*) AS over_limit_share
FROM lake l JOIN road_classes c ON l.road_type = c.road_type
WHERE l.average_speed IS NOT NULL GROUP BY l.road_id, l.road_type
