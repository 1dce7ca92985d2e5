WITH {{decoded_messages}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, event_ts
                               ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn
  FROM accepted
)
SELECT sensor_id, event_ts, kafka_partition, kafka_offset, road_id, road_type, zone,
       vehicle_count, average_speed, occupancy_rate
FROM ranked WHERE rn = 1
