WITH d AS (SELECT DISTINCT * FROM zone_congestion_runs WHERE zone IS NOT NULL),
l AS (
  SELECT zone, run_date, status,
         row_number() OVER (PARTITION BY zone, run_date
                            ORDER BY run_id DESC, global_congestion_rate DESC NULLS LAST, status DESC) AS rn
  FROM d
)
SELECT d.zone, d.run_date, count(DISTINCT d.run_id) AS runs, avg(d.global_congestion_rate) AS avg_rate,
       max(d.global_congestion_rate) AS max_rate, any_value(l.status) AS last_status
FROM d JOIN l ON l.zone = d.zone AND l.run_date = d.run_date AND l.rn = 1
GROUP BY d.zone, d.run_date
