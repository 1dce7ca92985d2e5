-- Distinct rows of the newest run present in all three snapshot tables.
_run AS (
  SELECT max(run_id) AS run_id FROM (SELECT DISTINCT run_id FROM zone_traffic_runs)
  JOIN (SELECT DISTINCT run_id FROM zone_congestion_runs) USING (run_id)
  JOIN (SELECT DISTINCT run_id FROM road_speed_runs) USING (run_id)
), tr AS (
  SELECT DISTINCT * FROM zone_traffic_runs WHERE run_id = (SELECT run_id FROM _run)
), cr AS (
  SELECT DISTINCT * FROM zone_congestion_runs WHERE run_id = (SELECT run_id FROM _run)
), sr AS (
  SELECT DISTINCT * FROM road_speed_runs WHERE run_id = (SELECT run_id FROM _run)
)
