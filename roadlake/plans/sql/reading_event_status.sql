WITH {{decoded_messages}}
SELECT kafka_partition, kafka_offset, sensor_id, zone, occupancy_rate,
       CASE WHEN occupancy_rate IS NULL THEN NULL
            WHEN occupancy_rate > 80 THEN 'Congestion'
            WHEN occupancy_rate > 50 THEN 'Dense'
            ELSE 'Fluide' END AS event_status
FROM accepted
