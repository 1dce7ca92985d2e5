WITH {{decoded_messages}},
w AS (
  SELECT replace(zone, ' ', '_') AS zone, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
         occupancy_rate, broker_ts AT TIME ZONE 'UTC' AS arrival
  FROM accepted WHERE occupancy_rate IS NOT NULL
)
SELECT zone, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS readings,
       avg(occupancy_rate) AS avg_occupancy_rate
FROM w WHERE arrival <= window_start + INTERVAL 15 MINUTE
GROUP BY zone, window_start
HAVING count(*) >= 3 AND avg(occupancy_rate) > 80
