WITH {{lake_readings}},
z AS (SELECT zone, date, count(*) AS readings, avg(vehicle_count) AS avg_vehicle_count,
             avg(occupancy_rate) AS avg_occupancy_rate FROM lake GROUP BY zone, date)
SELECT *,
  CASE WHEN avg_occupancy_rate > 80 THEN 'CRITICAL' WHEN avg_occupancy_rate > 50 THEN 'HIGH'
       WHEN avg_occupancy_rate > 30 THEN 'MODERATE' ELSE 'LOW' END AS status,
  CASE WHEN round(avg_occupancy_rate::VARCHAR::DECIMAL(38, 18), 2) > 80 THEN 'URGENT'
       WHEN round(avg_occupancy_rate::VARCHAR::DECIMAL(38, 18), 2) > 50 THEN 'HIGH'
       WHEN round(avg_occupancy_rate::VARCHAR::DECIMAL(38, 18), 2) > 30 THEN 'MODERATE' ELSE 'LOW' END AS congestion_priority
FROM z
