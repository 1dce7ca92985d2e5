WITH {{lake_readings}}
SELECT zone,
  (CASE WHEN occupancy_rate < 0 OR occupancy_rate > 100 THEN -1
        WHEN occupancy_rate = 100 THEN 90
        ELSE floor(occupancy_rate / 10) * 10 END)::INTEGER AS bucket,
  count(*) AS readings
FROM lake WHERE occupancy_rate IS NOT NULL GROUP BY ALL
