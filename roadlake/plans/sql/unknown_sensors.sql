WITH {{decoded_messages}}
SELECT sensor_id, count(*) AS readings, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT zone) AS zones
FROM accepted a
WHERE sensor_id IS NULL OR NOT EXISTS (SELECT 1 FROM sensors s WHERE s.sensor_id = a.sensor_id)
GROUP BY sensor_id
