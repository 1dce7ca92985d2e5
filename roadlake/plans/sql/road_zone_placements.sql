WITH cur AS (
  SELECT road_id, zone, row_number() OVER (PARTITION BY road_id ORDER BY installed_at DESC, sensor_id DESC) AS rn
  FROM sensors WHERE removed_at IS NULL
)
SELECT s.road_id, count(*) AS sensors, count(*) FILTER (WHERE removed_at IS NULL) AS active_sensors,
       count(DISTINCT s.zone) AS zones, any_value(c.zone) AS current_zone
FROM sensors s LEFT JOIN cur c ON c.road_id = s.road_id AND c.rn = 1
GROUP BY s.road_id
