WITH {{decoded_messages}},
w AS (
  SELECT road_id, average_speed, broker_ts AT TIME ZONE 'UTC' AS arrival,
         time_bucket(INTERVAL 15 MINUTE, event_ts) - k * INTERVAL 15 MINUTE AS window_start
  FROM accepted, range(4) t(k)
  WHERE road_id IS NOT NULL AND average_speed IS NOT NULL
)
SELECT road_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS readings,
       avg(average_speed) AS avg_speed
FROM w WHERE arrival <= window_start + INTERVAL 120 MINUTE
GROUP BY road_id, window_start
