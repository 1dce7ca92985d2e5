WITH {{lake_readings}}
SELECT zone, avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate,
       count(*) AS measurements_count,
       CASE WHEN avg(occupancy_rate) > 80 THEN 'CRITICAL' WHEN avg(occupancy_rate) > 50 THEN 'HIGH'
            WHEN avg(occupancy_rate) > 30 THEN 'MODERATE' ELSE 'LOW' END AS status
FROM lake GROUP BY zone
