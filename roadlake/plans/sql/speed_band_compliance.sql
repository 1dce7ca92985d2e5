WITH {{decoded_messages}},
banded AS (
  SELECT replace(zone, ' ', '_') AS zone, road_type, event_ts::DATE AS date, average_speed,
    CASE WHEN occupancy_rate IS NULL THEN NULL
         WHEN road_type = 'Autoroute' THEN CASE WHEN occupancy_rate >= 90 THEN 20 WHEN occupancy_rate >= 70 THEN 50 ELSE 80 END
         WHEN road_type = 'Avenue' THEN CASE WHEN occupancy_rate >= 90 THEN 5 WHEN occupancy_rate >= 70 THEN 20 ELSE 40 END
         ELSE CASE WHEN occupancy_rate >= 90 THEN 2 WHEN occupancy_rate >= 70 THEN 10 ELSE 20 END END AS lo,
    CASE WHEN occupancy_rate IS NULL THEN NULL
         WHEN road_type = 'Autoroute' THEN CASE WHEN occupancy_rate >= 90 THEN 50 WHEN occupancy_rate >= 70 THEN 80 ELSE 140 END
         WHEN road_type = 'Avenue' THEN CASE WHEN occupancy_rate >= 90 THEN 25 WHEN occupancy_rate >= 70 THEN 40 ELSE 60 END
         ELSE CASE WHEN occupancy_rate >= 90 THEN 10 WHEN occupancy_rate >= 70 THEN 20 ELSE 30 END END AS hi
  FROM accepted
), c AS (SELECT *, lo <= average_speed AND average_speed <= hi AS ib FROM banded)
SELECT zone, road_type, date, count(*) AS checked, count(*) FILTER (WHERE ib) AS in_band,
       count(*) FILTER (WHERE ib) / count(*) AS in_band_share
FROM c WHERE ib IS NOT NULL GROUP BY zone, road_type, date
