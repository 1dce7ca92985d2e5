SELECT 'zone_traffic_runs' AS table_name, run_id, count(*) AS row_count,
       count(DISTINCT zone) + max(CASE WHEN zone IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_traffic_runs x WHERE x.run_id = t.run_id)) AS repeated_rows
FROM zone_traffic_runs t GROUP BY run_id
UNION ALL
SELECT 'zone_congestion_runs', run_id, count(*),
       count(DISTINCT zone) + max(CASE WHEN zone IS NULL THEN 1 ELSE 0 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_congestion_runs x WHERE x.run_id = t.run_id))
FROM zone_congestion_runs t GROUP BY run_id
UNION ALL
SELECT 'road_speed_runs', run_id, count(*),
       count(DISTINCT road_id) + max(CASE WHEN road_id IS NULL THEN 1 ELSE 0 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM road_speed_runs x WHERE x.run_id = t.run_id))
FROM road_speed_runs t GROUP BY run_id
