WITH r AS (
  SELECT zone, run_id, status,
         row_number() OVER (PARTITION BY zone, run_id
                            ORDER BY global_congestion_rate DESC NULLS LAST, status DESC) AS rn
  FROM zone_congestion_runs WHERE zone IS NOT NULL
), s AS (
  SELECT zone, run_id, status,
         lag(run_id) OVER (PARTITION BY zone ORDER BY run_id) AS previous_run_id,
         lag(status) OVER (PARTITION BY zone ORDER BY run_id) AS previous_status
  FROM r WHERE rn = 1
)
SELECT zone, run_id, previous_run_id, previous_status, status
FROM s WHERE previous_run_id IS NOT NULL AND status <> previous_status
