WITH {{lake_readings}}
SELECT zone, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
       avg(vehicle_count) AS avg_vehicle_count, avg(occupancy_rate) AS avg_occupancy_rate,
       avg(average_speed) AS avg_speed
FROM lake WHERE event_ts IS NOT NULL GROUP BY ALL
