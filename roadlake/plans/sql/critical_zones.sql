WITH {{latest_run}}, {{summary_of}}
SELECT zone, occupancy_rate_avg, congestion_rate_pct, traffic_level, congestion_priority
FROM summary WHERE traffic_level = 'CRITICAL' OR congestion_priority = 'URGENT'
