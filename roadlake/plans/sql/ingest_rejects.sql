WITH {{decoded_messages}}
SELECT kafka_partition, kafka_offset, reason, value FROM decoded WHERE NOT accepted
