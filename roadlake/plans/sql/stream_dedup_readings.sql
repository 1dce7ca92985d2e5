WITH {{decoded_messages}},
o AS (
  SELECT *, lag(broker_ts) OVER (PARTITION BY value ORDER BY broker_ts, kafka_partition, kafka_offset) AS prev
  FROM accepted
)
SELECT kafka_partition, kafka_offset, sensor_id, event_ts
FROM o WHERE prev IS NULL OR broker_ts - prev > INTERVAL 1 HOUR
