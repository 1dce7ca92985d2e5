WITH good AS (
  SELECT * FROM serving_exports
  WHERE error IS NULL AND table_name IN ('traffic_by_zone', 'speed_by_road', 'congestion_alerts', 'mobility_summary')
), moments AS (
  SELECT m.export_ts AS start_ts,
    (SELECT arg_max(run_ts, (export_ts, export_id)) FROM good g WHERE g.export_ts <= m.export_ts AND table_name = 'traffic_by_zone') AS traffic_run_ts,
    (SELECT arg_max(run_ts, (export_ts, export_id)) FROM good g WHERE g.export_ts <= m.export_ts AND table_name = 'speed_by_road') AS speed_run_ts,
    (SELECT arg_max(run_ts, (export_ts, export_id)) FROM good g WHERE g.export_ts <= m.export_ts AND table_name = 'congestion_alerts') AS congestion_run_ts,
    (SELECT arg_max(run_ts, (export_ts, export_id)) FROM good g WHERE g.export_ts <= m.export_ts AND table_name = 'mobility_summary') AS summary_run_ts
  FROM (SELECT DISTINCT export_ts FROM good) m
), marked AS (
  SELECT *, (traffic_run_ts, speed_run_ts, congestion_run_ts, summary_run_ts)
    IS DISTINCT FROM lag((traffic_run_ts, speed_run_ts, congestion_run_ts, summary_run_ts)) OVER (ORDER BY start_ts) AS changed
  FROM moments
)
SELECT start_ts, lead(start_ts) OVER (ORDER BY start_ts) AS end_ts, traffic_run_ts, speed_run_ts, congestion_run_ts, summary_run_ts,
  coalesce(traffic_run_ts = speed_run_ts AND speed_run_ts = congestion_run_ts AND congestion_run_ts = summary_run_ts, false) AS consistent
FROM marked WHERE changed
