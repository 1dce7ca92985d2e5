WITH {{latest_run}}
SELECT road_id, road_type, speed_avg_kmh,
  CASE WHEN speed_avg_kmh > 80 THEN 'FAST' WHEN speed_avg_kmh > 50 THEN 'NORMAL'
       WHEN speed_avg_kmh > 30 THEN 'SLOW' ELSE 'VERY_SLOW' END AS speed_category
FROM (SELECT road_id, road_type, round(avg_speed::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS speed_avg_kmh FROM sr)
