-- Mobility summary of the traffic rows tr and congestion rows cr.
tk AS (
  SELECT zone, vehicle_count_avg, occupancy_rate_avg,
    CASE WHEN occupancy_rate_avg < 20 THEN 'LOW' WHEN occupancy_rate_avg < 50 THEN 'MODERATE'
         WHEN occupancy_rate_avg < 80 THEN 'HIGH' ELSE 'CRITICAL' END AS traffic_level
  FROM (SELECT zone, round(avg_vehicle_count::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS vehicle_count_avg,
               round(avg_occupancy_rate::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS occupancy_rate_avg FROM tr)
), ck AS (
  SELECT zone, congestion_rate_pct,
    CASE WHEN congestion_rate_pct > 80 THEN 'URGENT' WHEN congestion_rate_pct > 50 THEN 'HIGH'
         WHEN congestion_rate_pct > 30 THEN 'MODERATE' ELSE 'LOW' END AS congestion_priority
  FROM (SELECT zone, round(global_congestion_rate::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS congestion_rate_pct FROM cr)
), summary AS (
  SELECT coalesce(tk.zone, ck.zone) AS zone, tk.vehicle_count_avg, tk.occupancy_rate_avg, tk.traffic_level,
         ck.congestion_rate_pct, ck.congestion_priority,
         CASE WHEN ck.congestion_rate_pct IS NOT NULL THEN 'ALERT' ELSE 'NORMAL' END AS alert_status
  FROM tk FULL OUTER JOIN ck ON tk.zone = ck.zone
)
