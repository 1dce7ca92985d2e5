WITH {{decoded_messages}}
SELECT sensor_id, count(*) AS readings, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT event_ts::DATE) AS active_days, count(DISTINCT zone) AS zones
FROM accepted GROUP BY sensor_id
