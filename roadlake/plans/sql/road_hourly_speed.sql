WITH {{lake_readings}}
SELECT road_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS readings,
       count(average_speed) AS speed_readings, avg(average_speed) AS avg_speed,
       min(average_speed) AS min_speed, max(average_speed) AS max_speed
FROM lake WHERE event_ts IS NOT NULL GROUP BY ALL
