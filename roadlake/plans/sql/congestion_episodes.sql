WITH {{decoded_messages}}, {{dedup_readings}},
f AS (
  SELECT sensor_id, event_ts, occupancy_rate, coalesce(occupancy_rate > 80, false) AS hot
  FROM dedup WHERE sensor_id IS NOT NULL
), g AS (
  SELECT *, sum(CASE WHEN hot THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_id ORDER BY event_ts
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM f
)
SELECT sensor_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS readings,
       max(occupancy_rate) AS max_occupancy
FROM g WHERE hot GROUP BY sensor_id, ep
