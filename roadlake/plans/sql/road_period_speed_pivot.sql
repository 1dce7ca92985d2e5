WITH {{lake_readings}},
p AS (SELECT road_id, average_speed,
        CASE WHEN hour(event_ts) BETWEEN 7 AND 9 OR hour(event_ts) BETWEEN 17 AND 19 THEN 'peak'
             WHEN hour(event_ts) BETWEEN 10 AND 16 THEN 'day' ELSE 'night' END AS period
      FROM lake WHERE event_ts IS NOT NULL AND average_speed IS NOT NULL)
SELECT road_id, count(*) AS readings,
       avg(average_speed) FILTER (WHERE period = 'peak') AS peak_avg_speed,
       avg(average_speed) FILTER (WHERE period = 'day') AS day_avg_speed,
       avg(average_speed) FILTER (WHERE period = 'night') AS night_avg_speed
FROM p GROUP BY road_id
