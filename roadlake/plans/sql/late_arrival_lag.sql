WITH {{decoded_messages}},
l AS (
  SELECT replace(zone, ' ', '_') AS zone,
         date_diff('microsecond', event_ts, broker_ts AT TIME ZONE 'UTC') / 1000000.0 AS lag_s
  FROM accepted
), r AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY lag_s) AS rn, count(*) OVER (PARTITION BY zone) AS n FROM l
)
SELECT zone, any_value(n) AS readings,
       min(lag_s) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_lag_s,
       min(lag_s) FILTER (WHERE rn = (95 * n + 99) // 100) AS p95_lag_s,
       max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 3600) AS late_over_1h
FROM r GROUP BY zone
