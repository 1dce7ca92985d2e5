WITH {{latest_run}}, {{summary_of}}
SELECT * FROM summary
ORDER BY zone ASC NULLS FIRST, vehicle_count_avg ASC NULLS FIRST, occupancy_rate_avg ASC NULLS FIRST,
         traffic_level ASC NULLS FIRST, congestion_rate_pct ASC NULLS FIRST,
         congestion_priority ASC NULLS FIRST, alert_status ASC NULLS FIRST
LIMIT 5
