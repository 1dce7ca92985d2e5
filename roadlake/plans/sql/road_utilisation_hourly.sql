WITH {{decoded_messages}}
SELECT a.road_id, date_trunc('hour', a.event_ts) AS hour_start, count(*) AS readings,
       avg(a.vehicle_count) AS avg_vehicle_count, avg(a.vehicle_count / c.capacity) AS utilisation
FROM accepted a JOIN road_classes c ON a.road_type = c.road_type
WHERE a.vehicle_count IS NOT NULL AND c.capacity IS NOT NULL
GROUP BY a.road_id, date_trunc('hour', a.event_ts)
