WITH {{lake_readings}},
c AS (SELECT road_type, CASE WHEN average_speed > 80 THEN 'FAST' WHEN average_speed > 50 THEN 'NORMAL'
                             WHEN average_speed > 30 THEN 'SLOW' ELSE 'VERY_SLOW' END AS speed_category
      FROM lake WHERE average_speed IS NOT NULL),
g AS (SELECT road_type, speed_category, count(*) AS readings FROM c GROUP BY road_type, speed_category)
SELECT road_type, speed_category, readings, readings / sum(readings) OVER (PARTITION BY road_type) AS share FROM g
