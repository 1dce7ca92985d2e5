WITH t AS (SELECT run_id, count(*) AS n, max(run_date) AS d FROM zone_traffic_runs GROUP BY run_id),
c AS (SELECT run_id, count(*) AS n, max(run_date) AS d FROM zone_congestion_runs GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n, max(run_date) AS d FROM road_speed_runs GROUP BY run_id)
SELECT t.run_id, greatest(t.d, c.d, s.d) AS run_date, t.n AS zone_traffic_rows, c.n AS zone_congestion_rows,
       s.n AS road_speed_rows
FROM t JOIN c USING (run_id) JOIN s USING (run_id)
ORDER BY t.run_id DESC LIMIT 1
