WITH {{lake_readings}},
d AS (SELECT date, zone, avg(occupancy_rate) AS avg_occupancy_rate
      FROM lake WHERE zone IS NOT NULL AND occupancy_rate IS NOT NULL GROUP BY ALL)
SELECT date, zone, avg_occupancy_rate,
       dense_rank() OVER (PARTITION BY date ORDER BY avg_occupancy_rate DESC)::INTEGER AS dense_rank
FROM d
