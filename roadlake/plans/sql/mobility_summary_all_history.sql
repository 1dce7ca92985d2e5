WITH tr AS (SELECT * FROM zone_traffic_runs), cr AS (SELECT * FROM zone_congestion_runs), {{summary_of}}
SELECT * FROM summary
