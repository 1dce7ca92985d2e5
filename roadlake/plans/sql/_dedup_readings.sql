-- First-arriving reading per (sensor_id, event_ts).
_dd AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY broker_ts, kafka_partition, kafka_offset) AS _rn
  FROM accepted
), dedup AS (SELECT * FROM _dd WHERE _rn = 1)
