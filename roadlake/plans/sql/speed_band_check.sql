WITH {{decoded_messages}},
banded AS (
  SELECT kafka_partition, kafka_offset, road_type, occupancy_rate, average_speed,
    CASE WHEN occupancy_rate IS NULL THEN NULL
         WHEN road_type = 'Autoroute' THEN CASE WHEN occupancy_rate >= 90 THEN 20 WHEN occupancy_rate >= 70 THEN 50 ELSE 80 END
         WHEN road_type = 'Avenue' THEN CASE WHEN occupancy_rate >= 90 THEN 5 WHEN occupancy_rate >= 70 THEN 20 ELSE 40 END
         ELSE CASE WHEN occupancy_rate >= 90 THEN 2 WHEN occupancy_rate >= 70 THEN 10 ELSE 20 END
    END::DOUBLE AS speed_lo,
    CASE WHEN occupancy_rate IS NULL THEN NULL
         WHEN road_type = 'Autoroute' THEN CASE WHEN occupancy_rate >= 90 THEN 50 WHEN occupancy_rate >= 70 THEN 80 ELSE 140 END
         WHEN road_type = 'Avenue' THEN CASE WHEN occupancy_rate >= 90 THEN 25 WHEN occupancy_rate >= 70 THEN 40 ELSE 60 END
         ELSE CASE WHEN occupancy_rate >= 90 THEN 10 WHEN occupancy_rate >= 70 THEN 20 ELSE 30 END
    END::DOUBLE AS speed_hi
  FROM accepted
)
SELECT *, speed_lo <= average_speed AND average_speed <= speed_hi AS in_band FROM banded
