WITH {{lake_readings}}
SELECT zone, date, count(*) AS readings,
       count(*) FILTER (WHERE occupancy_rate > 80) / count(*) AS congestion_share,
       count(*) FILTER (WHERE occupancy_rate > 50 AND occupancy_rate <= 80) / count(*) AS dense_share,
       count(*) FILTER (WHERE occupancy_rate <= 50) / count(*) AS fluide_share
FROM lake WHERE occupancy_rate IS NOT NULL GROUP BY ALL
