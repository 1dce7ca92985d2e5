WITH {{decoded_messages}}, {{dedup_readings}},
l AS (
  SELECT sensor_id, event_ts,
         CASE WHEN occupancy_rate IS NULL THEN NULL WHEN occupancy_rate > 80 THEN 'Congestion'
              WHEN occupancy_rate > 50 THEN 'Dense' ELSE 'Fluide' END AS s
  FROM dedup WHERE sensor_id IS NOT NULL
), p AS (SELECT lag(s) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS from_status, s AS to_status FROM l)
SELECT from_status, to_status, count(*) AS transitions FROM p
WHERE from_status IS NOT NULL AND to_status IS NOT NULL GROUP BY ALL
