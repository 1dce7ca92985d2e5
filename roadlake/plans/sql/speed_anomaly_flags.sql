WITH {{lake_readings}},
r AS (
  SELECT date, zone, file_name, sensor_id, event_ts, road_id, average_speed, hour(event_ts) AS hr
  FROM lake WHERE road_id IS NOT NULL AND event_ts IS NOT NULL AND average_speed IS NOT NULL
), m AS (SELECT road_id, hr, median(average_speed) AS group_median FROM r GROUP BY ALL),
d AS (SELECT r.*, m.group_median, abs(r.average_speed - m.group_median) AS dev FROM r JOIN m USING (road_id, hr)),
a AS (SELECT road_id, hr, median(dev) AS group_mad FROM d GROUP BY ALL)
SELECT date, zone, file_name, sensor_id, event_ts, road_id, average_speed, group_median, group_mad, dev / group_mad AS score
FROM d JOIN a USING (road_id, hr)
WHERE group_mad > 0 AND dev > 5 * group_mad
