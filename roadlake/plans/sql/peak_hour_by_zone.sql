WITH {{lake_readings}},
h AS (SELECT zone, hour(event_ts) AS hr, avg(occupancy_rate) AS a, count(*) AS n
      FROM lake WHERE event_ts IS NOT NULL AND occupancy_rate IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY a DESC, hr ASC) AS rn FROM h)
SELECT zone, hr::INTEGER AS peak_hour, a AS peak_avg_occupancy, n AS readings FROM r WHERE rn = 1
