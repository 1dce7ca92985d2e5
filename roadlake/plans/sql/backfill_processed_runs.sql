WITH {{lake_readings}},
runs AS (
  SELECT run_id, try_strptime(run_id::VARCHAR, '%Y%m%d%H%M%S') AS run_ts
  FROM (SELECT run_id FROM zone_traffic_runs UNION SELECT run_id FROM zone_congestion_runs UNION SELECT run_id FROM road_speed_runs)
), landed AS (
  SELECT *, try_strptime(regexp_extract(file_name, '^events_(\d{8}_\d{6})_\d+\.jsonl$', 1), '%Y%m%d_%H%M%S') AS flushed FROM lake
)
SELECT run_id, zone, avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate,
  count(*) AS measurements_count,
  CASE WHEN avg(occupancy_rate) > 80 THEN 'CRITICAL' WHEN avg(occupancy_rate) > 50 THEN 'HIGH'
       WHEN avg(occupancy_rate) > 30 THEN 'MODERATE' ELSE 'LOW' END AS status
FROM runs JOIN landed ON flushed <= run_ts
GROUP BY run_id, zone
