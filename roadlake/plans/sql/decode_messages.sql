WITH {{decoded_messages}}
SELECT kafka_partition, kafka_offset, sensor_id, road_id, road_type, zone, vehicle_count,
       average_speed, occupancy_rate, event_time, event_ts, accepted
FROM decoded
