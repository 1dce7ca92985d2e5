WITH {{lake_readings}}
SELECT zone, CASE WHEN dayofweek(event_ts) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
       hour(event_ts)::INTEGER AS hour_of_day, count(*) AS readings, avg(occupancy_rate) AS avg_occupancy_rate
FROM lake WHERE event_ts IS NOT NULL AND occupancy_rate IS NOT NULL GROUP BY ALL
