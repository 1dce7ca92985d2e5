WITH {{decoded_messages}},
j AS (
  SELECT a.sensor_id,
    (a.zone IS NULL OR s.zone IS NULL OR a.zone <> s.zone) AS zb,
    (a.road_id IS NULL OR s.road_id IS NULL OR a.road_id <> s.road_id
     OR a.road_type IS NULL OR s.road_type IS NULL OR a.road_type <> s.road_type) AS rb
  FROM accepted a JOIN sensors s ON a.sensor_id = s.sensor_id
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE zb) AS zone_mismatches,
       count(*) FILTER (WHERE rb) AS road_mismatches
FROM j GROUP BY sensor_id
HAVING count(*) FILTER (WHERE zb) > 0 OR count(*) FILTER (WHERE rb) > 0
