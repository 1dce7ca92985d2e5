WITH {{decoded_messages}}
SELECT a.kafka_partition, a.kafka_offset, a.road_type, c.max_speed, c.capacity
FROM accepted a LEFT JOIN road_classes c ON a.road_type = c.road_type
