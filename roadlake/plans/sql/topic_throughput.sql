SELECT kafka_partition, date_trunc('minute', broker_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM sensor_messages GROUP BY ALL
