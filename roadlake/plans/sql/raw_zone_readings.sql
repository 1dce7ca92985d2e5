WITH {{lake_readings}}
SELECT date, zone, file_name, sensor_id, road_id, road_type, vehicle_count, average_speed,
       occupancy_rate, event_time, event_ts
FROM lake
