WITH {{lake_readings}},
d AS (SELECT date, road_id, avg(occupancy_rate) AS avg_occupancy_rate, count(*) AS readings
      FROM lake WHERE road_id IS NOT NULL AND occupancy_rate IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY avg_occupancy_rate DESC, road_id COLLATE C ASC) AS rank FROM d)
SELECT date, rank::INTEGER AS rank, road_id, avg_occupancy_rate, readings FROM r WHERE rank <= 10
