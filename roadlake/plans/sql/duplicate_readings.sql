WITH {{decoded_messages}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY broker_ts, kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY value) AS copies,
         max(broker_ts) OVER (PARTITION BY value) AS last_broker_ts
  FROM accepted
)
SELECT kafka_partition AS first_partition, kafka_offset AS first_offset, sensor_id, event_ts,
       copies, last_broker_ts
FROM ranked WHERE rn = 1 AND copies >= 2
