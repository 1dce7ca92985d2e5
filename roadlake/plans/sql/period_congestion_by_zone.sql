WITH {{lake_readings}},
p AS (SELECT zone, occupancy_rate,
        CASE WHEN hour(event_ts) BETWEEN 7 AND 9 OR hour(event_ts) BETWEEN 17 AND 19 THEN 'peak'
             WHEN hour(event_ts) BETWEEN 10 AND 16 THEN 'day' ELSE 'night' END AS period_of_day
      FROM lake WHERE event_ts IS NOT NULL),
a AS (SELECT zone, period_of_day, count(*) AS readings, avg(occupancy_rate) AS avg_occupancy_rate FROM p GROUP BY ALL)
SELECT *, CASE WHEN avg_occupancy_rate > 80 THEN 'CRITICAL' WHEN avg_occupancy_rate > 50 THEN 'HIGH'
               WHEN avg_occupancy_rate > 30 THEN 'MODERATE' ELSE 'LOW' END AS status
FROM a
