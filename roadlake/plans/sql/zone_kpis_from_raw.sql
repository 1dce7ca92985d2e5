WITH {{lake_readings}},
z AS (
  SELECT zone, avg(vehicle_count) AS v, avg(occupancy_rate) AS o, count(*) AS n FROM lake GROUP BY zone
), lab AS (
  SELECT zone, n, v, o,
    CASE WHEN o > 80 THEN 'CRITICAL' WHEN o > 50 THEN 'HIGH' WHEN o > 30 THEN 'MODERATE' ELSE 'LOW' END AS status,
    round(v::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS vr,
    round(o::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS r
  FROM z
), full_rows AS (
  SELECT zone, n AS measurements_count, status, vr AS vehicle_count_avg, r AS occupancy_rate_avg,
    CASE WHEN r < 20 THEN 'LOW' WHEN r < 50 THEN 'MODERATE' WHEN r < 80 THEN 'HIGH' ELSE 'CRITICAL' END AS traffic_level,
    r AS congestion_rate_pct,
    CASE WHEN r > 80 THEN 'URGENT' WHEN r > 50 THEN 'HIGH' WHEN r > 30 THEN 'MODERATE' ELSE 'LOW' END AS congestion_priority,
    CASE WHEN r IS NOT NULL THEN 'ALERT' ELSE 'NORMAL' END AS alert_status
  FROM lab
)
SELECT * FROM full_rows WHERE zone IS NOT NULL
UNION ALL
SELECT zone, NULL, NULL, vehicle_count_avg, occupancy_rate_avg, traffic_level, NULL, NULL, 'NORMAL'
FROM full_rows WHERE zone IS NULL
UNION ALL
SELECT zone, measurements_count, status, NULL, NULL, NULL, congestion_rate_pct, congestion_priority, alert_status
FROM full_rows WHERE zone IS NULL
