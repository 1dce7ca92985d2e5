WITH {{decoded_messages}},
j AS (SELECT a.*, c.max_speed, c.capacity FROM accepted a LEFT JOIN road_classes c ON a.road_type = c.road_type),
t AS (SELECT count(*) AS total FROM j),
checks AS (
  SELECT 'vehicle_count_null' AS check_name, count(*) FILTER (WHERE vehicle_count IS NULL) AS failing FROM j
  UNION ALL SELECT 'vehicle_count_negative', count(*) FILTER (WHERE vehicle_count < 0) FROM j
  UNION ALL SELECT 'vehicle_count_over_capacity', count(*) FILTER (WHERE vehicle_count > capacity) FROM j
  UNION ALL SELECT 'speed_null', count(*) FILTER (WHERE average_speed IS NULL) FROM j
  UNION ALL SELECT 'speed_out_of_range', count(*) FILTER (WHERE average_speed < 2 OR average_speed > 140) FROM j
  UNION ALL SELECT 'occupancy_null', count(*) FILTER (WHERE occupancy_rate IS NULL) FROM j
  UNION ALL SELECT 'occupancy_out_of_range', count(*) FILTER (WHERE occupancy_rate < 0 OR occupancy_rate > 100) FROM j
  UNION ALL SELECT 'road_type_unknown', count(*) FILTER (WHERE max_speed IS NULL) FROM j
  UNION ALL SELECT 'sensor_id_null', count(*) FILTER (WHERE sensor_id IS NULL) FROM j
)
SELECT check_name, failing, total FROM checks, t
