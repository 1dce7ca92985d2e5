WITH {{decoded_messages}},
r AS (SELECT max(event_ts) AS r FROM accepted),
l AS (SELECT sensor_id, max(event_ts) AS last_event_ts FROM accepted GROUP BY sensor_id),
x AS (
  SELECT s.sensor_id, s.road_id, s.zone, l.last_event_ts,
         date_diff('microsecond', l.last_event_ts, r.r) / 3600000000.0 AS hours_silent,
         l.last_event_ts IS NULL OR l.last_event_ts < r.r - INTERVAL 24 HOUR AS stale
  FROM sensors s LEFT JOIN l ON s.sensor_id = l.sensor_id, r
  WHERE s.removed_at IS NULL
)
SELECT sensor_id, road_id, zone, last_event_ts, hours_silent FROM x WHERE stale
