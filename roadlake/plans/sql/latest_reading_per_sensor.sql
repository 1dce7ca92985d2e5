WITH {{decoded_messages}},
r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id
                               ORDER BY event_ts DESC, broker_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM accepted WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, event_ts, zone, road_id, vehicle_count, average_speed, occupancy_rate, kafka_partition, kafka_offset
FROM r WHERE rn = 1
