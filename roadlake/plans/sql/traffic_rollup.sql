WITH {{lake_readings}}
SELECT 'zone_road_type' AS level, zone, road_type, count(*) AS readings,
       avg(occupancy_rate) AS avg_occupancy_rate, avg(average_speed) AS avg_speed FROM lake GROUP BY zone, road_type
UNION ALL
SELECT 'zone', zone, NULL, count(*), avg(occupancy_rate), avg(average_speed) FROM lake GROUP BY zone
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(occupancy_rate), avg(average_speed) FROM lake
